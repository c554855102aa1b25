WITH tested AS (
    SELECT channel_id, count(*) AS switches, median(retention) AS hold,
           median(abs(retention - 1)) AS swing
    FROM {{game_switch_retention}}
    WHERE retention IS NOT NULL AND switched_at >= TIMESTAMPTZ '2024-03-05 08:00:00+00'
    GROUP BY channel_id
)
SELECT loyalty_category, count(*) AS channel_count, count(hold) AS tested_channels,
       CAST(coalesce(sum(switches), 0) AS BIGINT) AS switches, median(hold) AS median_hold,
       quantile_cont(swing, 0.25) AS swing_p25, median(swing) AS swing_median,
       quantile_cont(swing, 0.75) AS swing_p75
FROM {{scorecard_backfill}} LEFT JOIN tested USING (channel_id)
WHERE run_date = DATE '2024-03-04'
GROUP BY loyalty_category
