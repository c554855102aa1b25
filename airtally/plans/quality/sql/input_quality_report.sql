WITH counts AS (
    SELECT count(*) AS checked,
           count(*) - count(channel_id) AS null_channel,
           count(*) - count(game_id) AS null_game,
           count(*) - count(viewers) AS null_viewers,
           count(*) - count(pulled_at) AS null_time,
           count(*) FILTER (viewers < 0) AS negative_viewers,
           count(channel_id) FILTER (channel_id NOT IN (SELECT channel_id FROM channels))
               AS unknown_channel,
           count(game_id) FILTER (game_id NOT IN (SELECT game_id FROM games)) AS unknown_game,
           count(*) - count(DISTINCT (channel_id, game_id, viewers, pulled_at)) AS repeated_sample
    FROM stream_peeks
    UNION ALL BY NAME
    SELECT count(*) AS checked,
           count(*) - count(name) AS null_name,
           count(*) - count(language) AS null_language,
           count(name) - count(DISTINCT name) AS repeated_name
    FROM channels
    UNION ALL BY NAME
    SELECT count(*) AS checked, count(*) - count(title) AS null_title FROM games
    UNION ALL BY NAME
    SELECT count(*) AS checked,
           count(*) - count(genre) AS null_genre,
           count(title) - count(DISTINCT title) AS repeated_lookup_title
    FROM game_genres
)
SELECT check_name, checked, failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failed)
