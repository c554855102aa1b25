-- One row per channel and instant.
SELECT channel_id, pulled_at, game_id, viewers
FROM stream_peeks
WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id, pulled_at
    ORDER BY loaded_at DESC, viewers DESC NULLS LAST, game_id DESC NULLS LAST
) = 1
