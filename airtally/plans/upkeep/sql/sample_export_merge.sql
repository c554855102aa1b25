WITH exported AS (
    SELECT * FROM {{sample_export_ingest}}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY channel_id, pulled_at ORDER BY line_id DESC) = 1
),
merged AS (
    SELECT pulled_at, viewers, false AS is_new FROM stream_peeks
    UNION ALL
    SELECT pulled_at, viewers, true
    FROM exported ANTI JOIN stream_peeks USING (channel_id, pulled_at)
)
SELECT CAST(timezone('UTC', pulled_at) AS DATE) AS pulled_day, count(*) AS samples,
       count(*) FILTER (is_new) AS inserted, CAST(coalesce(sum(viewers), 0) AS BIGINT) AS viewer_sum
FROM merged
GROUP BY pulled_day
