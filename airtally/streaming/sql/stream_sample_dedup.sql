SELECT DISTINCT channel_id, game_id, viewers, pulled_at
FROM stream_peeks
WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL AND coalesce(viewers, 0) >= 0
