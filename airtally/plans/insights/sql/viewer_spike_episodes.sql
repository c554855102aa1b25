WITH polls AS (FROM {{distinct_polls}} WHERE viewers IS NOT NULL),
bounds AS (
    SELECT channel_id,
           4 * quantile_cont(viewers, 0.75) - 3 * quantile_cont(viewers, 0.25) AS upper_bound
    FROM polls
    GROUP BY channel_id
),
high AS (
    SELECT *, lag(viewers) OVER timeline <= upper_bound
              OR pulled_at > lag(pulled_at) OVER timeline + INTERVAL 30 MINUTE AS after_break
    FROM polls JOIN bounds USING (channel_id)
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY pulled_at)
    QUALIFY viewers > upper_bound
)
SELECT channel_id, min(pulled_at) AS started_at, max(pulled_at) AS ended_at, count(*) AS samples,
       max(viewers) AS peak_viewers, first(game_id ORDER BY pulled_at) AS game_id, upper_bound
FROM (
    SELECT *, count(*) FILTER (after_break) OVER timeline AS episode
    FROM high
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY pulled_at)
)
GROUP BY channel_id, upper_bound, episode
