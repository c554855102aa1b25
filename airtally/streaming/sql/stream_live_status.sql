SELECT channel_id, name, min(pulled_at) OVER (PARTITION BY channel_id) AS first_seen,
       pulled_at AS last_seen, game_id, title, viewers
FROM stream_peeks LEFT JOIN channels USING (channel_id) LEFT JOIN games USING (game_id)
WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id
    ORDER BY pulled_at DESC, loaded_at DESC, viewers DESC NULLS LAST, game_id DESC NULLS LAST
) = 1
