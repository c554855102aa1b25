WITH polls AS (FROM {{local_samples}} WHERE channel_id IS NOT NULL),
periods AS (
    SELECT channel_id, period_no, count(pulled_at) / 6 AS airtime, avg(viewers) AS acv,
           count(DISTINCT game_id) AS game_count
    FROM (SELECT channel_id, unnest([0, 1, 2, 3, 4]) AS period_no FROM polls GROUP BY channel_id)
    LEFT JOIN polls USING (channel_id, period_no)
    GROUP BY channel_id, period_no
)
SELECT *, acv / nullif(lead(acv) OVER (PARTITION BY channel_id ORDER BY period_no), 0) AS acv_ratio
FROM periods
