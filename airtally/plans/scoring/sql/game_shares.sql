SELECT *,
       hours_watched / nullif(sum(hours_watched) OVER channel, 0) AS percentage_played,
       percentage_played ** 2 AS percentage_played_sq
FROM (
    SELECT channel_id, game_id, name, title,
           CAST(trunc(sum(viewers) / 6) AS BIGINT) AS hours_watched
    FROM {{recent_samples}} JOIN channels USING (channel_id) JOIN games USING (game_id)
    GROUP BY channel_id, game_id, name, title
)
WINDOW channel AS (PARTITION BY channel_id)
QUALIFY title IS NOT NULL
