WITH game_hours AS (
    SELECT channel_id, CAST(date_trunc('month', pulled_day) AS DATE) AS month_start, game_id,
           coalesce(trunc(sum(viewers) / 6), 0) AS hours
    FROM {{dated_samples}} JOIN games USING (game_id)
    WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL AND title IS NOT NULL
    GROUP BY channel_id, month_start, game_id
)
SELECT channel_id, month_start, count(*) AS game_count, CAST(sum(hours) AS BIGINT) AS hours_watched,
       1 - coalesce(sum(share * share), 0) AS variety_game_score,
       first(game_id ORDER BY hours DESC, game_id) AS top_game_id
FROM (
    SELECT *, hours / nullif(sum(hours) OVER (PARTITION BY channel_id, month_start), 0) AS share
    FROM game_hours
)
GROUP BY channel_id, month_start
