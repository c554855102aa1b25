-- Hours watched per named channel and titled game.
SELECT run, entity, channel_id, game_id, title,
       coalesce(if(whole_hours, trunc(sum(viewers) / 6), sum(viewers) / 6), 0) AS hours
FROM {{run_samples}}
WHERE is_recent AND name IS NOT NULL AND title IS NOT NULL
GROUP BY run, whole_hours, entity, channel_id, game_id, title
