SELECT channel_id, slot_start, game_id, viewers, pulled_at,
       count(*) OVER (PARTITION BY channel_id, slot_start) AS copies
FROM {{dated_samples}}
WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id, slot_start
    ORDER BY loaded_at DESC, pulled_at DESC, viewers DESC NULLS LAST, game_id DESC NULLS LAST
) = 1
