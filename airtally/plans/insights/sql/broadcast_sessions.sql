WITH marked AS (
    SELECT *, pulled_at > lag(pulled_at) OVER (PARTITION BY channel_id ORDER BY pulled_at)
                          + INTERVAL 30 MINUTE AS after_gap
    FROM {{distinct_polls}}
),
numbered AS (
    SELECT *, CAST(1 + count(*) FILTER (after_gap) OVER timeline AS INTEGER) AS session_no
    FROM marked
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY pulled_at)
)
SELECT channel_id, session_no, min(pulled_at) AS started_at, max(pulled_at) AS ended_at,
       count(*) AS samples, avg(viewers) AS acv, max(viewers) AS peak_viewers,
       count(DISTINCT game_id) AS game_count,
       first(game_id ORDER BY game_id IS NULL, game_rows DESC, game_id) AS main_game_id
FROM (
    SELECT *, count(*) OVER (PARTITION BY channel_id, session_no, game_id) AS game_rows
    FROM numbered
)
GROUP BY channel_id, session_no
