WITH polled AS (
    SELECT CAST(epoch(slot_start) / 600 AS BIGINT) AS slot, count(DISTINCT channel_id) AS channels
    FROM {{dated_samples}}
    WHERE channel_id IS NOT NULL AND pulled_at IS NOT NULL
    GROUP BY slot
),
slots AS (
    SELECT slot, coalesce(channels, 0) AS seen,
           quantile_cont(seen, 0.5) OVER (PARTITION BY slot % 144) AS usual
    FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM polled)
    LEFT JOIN polled USING (slot)
)
SELECT to_timestamp(min(slot) * 600) AS outage_start,
       to_timestamp((max(slot) + 1) * 600) AS outage_end,
       count(*) AS slots, CAST(sum(seen) AS BIGINT) AS seen, sum(usual) AS expected
FROM (
    SELECT *, slot - row_number() OVER (ORDER BY slot) AS outage FROM slots WHERE seen < usual / 2
)
GROUP BY outage
