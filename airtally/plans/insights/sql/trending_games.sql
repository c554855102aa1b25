WITH polls AS (
    SELECT game_id, channel_id,
           CAST(timezone('America/Los_Angeles', pulled_at) AS DATE) AS local_day,
           min(local_day) OVER (PARTITION BY game_id, channel_id) AS first_day
    FROM stream_peeks
    WHERE channel_id IS NOT NULL AND game_id IS NOT NULL
),
counts AS (
    SELECT game_id,
           count(DISTINCT channel_id) FILTER (local_day < DATE '2024-03-15') AS channels_before,
           count(DISTINCT channel_id) FILTER (local_day >= DATE '2024-03-15') AS channels_after,
           count(DISTINCT channel_id) FILTER (first_day >= DATE '2024-03-15') AS adopters
    FROM polls
    WHERE local_day BETWEEN DATE '2024-02-26' AND DATE '2024-04-01'
    GROUP BY game_id
)
SELECT CAST(row_number() OVER (ORDER BY channels_after - channels_before DESC, game_id) AS INTEGER)
           AS place,
       game_id, title, channels_before, channels_after, adopters
FROM counts LEFT JOIN games USING (game_id)
QUALIFY place <= 100
