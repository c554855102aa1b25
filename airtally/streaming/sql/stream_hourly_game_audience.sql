SELECT game_id, to_timestamp(floor(epoch(slot_start) / 3600) * 3600) AS hour_start,
       count(*) AS samples, count(DISTINCT channel_id) AS channel_count,
       sum(viewers) / 6 AS hours_watched, max(viewers) AS top_viewers
FROM {{dated_samples}}
WHERE game_id IS NOT NULL AND pulled_at IS NOT NULL
GROUP BY game_id, hour_start
