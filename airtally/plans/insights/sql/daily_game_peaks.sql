WITH by_channel AS (
    SELECT game_id, pulled_day, slot_start, channel_id, max(viewers) AS viewers
    FROM {{dated_samples}}
    WHERE COLUMNS(['channel_id', 'game_id', 'viewers', 'pulled_at']) IS NOT NULL
    GROUP BY game_id, pulled_day, slot_start, channel_id
)
SELECT game_id, pulled_day, CAST(sum(viewers) AS BIGINT) AS peak_viewers,
       slot_start AS peak_slot, count(*) AS channels_at_peak
FROM by_channel
GROUP BY game_id, pulled_day, slot_start
QUALIFY row_number() OVER (
    PARTITION BY game_id, pulled_day ORDER BY sum(viewers) DESC, slot_start
) = 1
