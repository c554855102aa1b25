WITH game_hours AS (
    SELECT run_date, channel_id, game_id, coalesce(trunc(sum(viewers) / 6), 0) AS hours
    FROM {{dated_samples}}
    JOIN channels USING (channel_id)
    JOIN games USING (game_id)
    JOIN (SELECT DATE '2024-03-19' + CAST(unnest(range(14)) AS INTEGER) AS run_date)
        ON pulled_day BETWEEN run_date - 90 AND run_date
    WHERE title IS NOT NULL
    GROUP BY run_date, channel_id, game_id
)
SELECT run_date, channel_id, count(*) AS game_count, CAST(sum(hours) AS BIGINT) AS hours_watched,
       1 - coalesce(sum(share * share), 0) AS variety_game_score
FROM (
    SELECT *, hours / nullif(sum(hours) OVER (PARTITION BY run_date, channel_id), 0) AS share
    FROM game_hours
)
GROUP BY run_date, channel_id
