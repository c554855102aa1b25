WITH marked AS (
    SELECT *, pulled_at > lag(pulled_at) OVER (PARTITION BY channel_id ORDER BY pulled_at)
                          + INTERVAL 30 MINUTE AS after_gap
    FROM stream_peeks
    WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL
)
SELECT channel_id, min(pulled_at) AS started_at, max(pulled_at) AS ended_at, count(*) AS samples,
       avg(viewers) AS acv, max(viewers) AS peak_viewers
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER timeline AS broadcast
    FROM marked
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY pulled_at)
)
GROUP BY channel_id, broadcast
