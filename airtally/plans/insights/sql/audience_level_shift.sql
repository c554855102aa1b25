WITH series AS (
    SELECT channel_id, pulled_day, quantile_cont(viewers, 0.5) AS audience
    FROM {{dated_samples}}
    WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL AND viewers IS NOT NULL
    GROUP BY channel_id, pulled_day
),
cuts AS (
    SELECT channel_id, cut.pulled_day AS shift_day, count(*) AS live_days,
           count(*) FILTER (other.pulled_day < cut.pulled_day) AS days_before,
           live_days - days_before AS days_after,
           avg(other.audience) FILTER (other.pulled_day < cut.pulled_day) AS level_before,
           avg(other.audience) FILTER (other.pulled_day >= cut.pulled_day) AS level_after,
           days_before * days_after / live_days * (level_after - level_before) ** 2 AS gain
    FROM series cut JOIN series other USING (channel_id)
    GROUP BY channel_id, cut.pulled_day
)
SELECT DISTINCT ON (channel_id) channel_id, live_days, shift_day, level_before, level_after
FROM cuts
WHERE live_days >= 14 AND days_before >= 5 AND days_after >= 5
QUALIFY gain >= 0.999999 * max(gain) OVER (PARTITION BY channel_id)
ORDER BY channel_id, shift_day
