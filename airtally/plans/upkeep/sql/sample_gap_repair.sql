WITH slots AS {{sample_slot_compaction}},
good AS (
    SELECT channel_id, slot_start, viewers, lead(viewers) OVER timeline AS next_viewers,
           CAST((epoch(lead(slot_start) OVER timeline) - epoch(slot_start)) / 600 AS BIGINT) AS width
    FROM slots WHERE viewers >= 0
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY slot_start)
), gaps AS (
    SELECT channel_id, slot_start + to_minutes(10 * step) AS slot_start,
           viewers + (next_viewers - viewers) * step / width AS estimate
    FROM (SELECT *, unnest(range(1, width)) AS step FROM good WHERE width <= 3)
), wanted AS (
    SELECT channel_id, slot_start, viewers, copies, estimate
    FROM slots FULL JOIN gaps USING (channel_id, slot_start)
)
SELECT w.channel_id, w.slot_start, s.game_id,
       CASE WHEN w.viewers >= 0 THEN w.viewers ELSE estimate END AS viewers,
       CASE WHEN w.viewers >= 0 THEN 'observed' WHEN w.copies IS NULL THEN 'inserted'
            WHEN estimate IS NULL THEN 'unknown' ELSE 'repaired' END AS origin
FROM wanted w
ASOF JOIN slots s ON s.channel_id = w.channel_id AND w.slot_start >= s.slot_start
