-- Every sample once per run, with its entity, its title and the windows it lies in.
SELECT runs.*, s.channel_id, s.game_id, s.viewers, c.name, c.language AS lang, g.title,
       CASE WHEN by_name THEN c.name ELSE CAST(c.channel_id AS VARCHAR) END AS entity,
       g.game_id IS NOT NULL AS known_game,
       CAST(timezone('UTC', pulled_at) AS DATE) BETWEEN run_date - 90 AND run_date AS is_recent,
       CAST(timezone('America/Los_Angeles', pulled_at) AS DATE)
           BETWEEN run_date - 89 AND run_date AS is_local
FROM stream_peeks s
LEFT JOIN channels c ON c.channel_id = s.channel_id
LEFT JOIN games g ON g.game_id = s.game_id
JOIN runs ON CAST(timezone('UTC', pulled_at) AS DATE) BETWEEN run_date - 90 AND run_date + 1
