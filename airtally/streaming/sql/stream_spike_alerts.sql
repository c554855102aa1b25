WITH bounds AS (
    SELECT channel_id,
           4 * quantile_cont(viewers, 0.75) - 3 * quantile_cont(viewers, 0.25) AS upper_bound
    FROM stream_peeks
    WHERE pulled_at < TIMESTAMPTZ '2024-03-15 00:00:00+00'
    GROUP BY channel_id
    HAVING count(viewers) > 180
)
SELECT DISTINCT channel_id, pulled_at, viewers, upper_bound
FROM stream_peeks JOIN bounds USING (channel_id)
WHERE pulled_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND viewers > upper_bound
