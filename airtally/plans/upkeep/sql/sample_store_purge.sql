WITH deleted AS (
    SELECT channel_id FROM channel_updates GROUP BY channel_id
    HAVING first(change_kind ORDER BY changed_at DESC, update_id DESC) = 'delete'
), fates AS (
    SELECT CAST(timezone('UTC', pulled_at) AS DATE) AS pulled_day, viewers,
           CASE WHEN channel_id IN (FROM deleted) THEN 'erased'
                WHEN pulled_day < DATE '2024-01-02' THEN 'archived'
                ELSE 'kept' END AS fate
    FROM stream_peeks
)
SELECT pulled_day,
       count(*) FILTER (fate = 'erased') AS erased,
       count(*) FILTER (fate = 'archived') AS archived,
       count(*) FILTER (fate = 'kept') AS kept,
       CAST(coalesce(sum(viewers) FILTER (fate = 'archived'), 0) AS BIGINT) AS archived_viewers,
       CAST(coalesce(sum(viewers) FILTER (fate = 'kept'), 0) AS BIGINT) AS kept_viewers
FROM fates
GROUP BY pulled_day
