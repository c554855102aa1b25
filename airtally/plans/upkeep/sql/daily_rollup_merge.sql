SELECT pulled_day, channel_id, game_id, count(*) AS samples, count(viewers) AS viewer_samples,
       CAST(sum(viewers) AS BIGINT) AS viewer_sum, max(viewers) AS peak_viewers
FROM {{dated_samples}}
WHERE pulled_at IS NOT NULL AND channel_id IS NOT NULL
GROUP BY pulled_day, channel_id, game_id
