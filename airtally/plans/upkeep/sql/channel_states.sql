-- Each channel's states in time order: its register row, then one update per instant.
SELECT *
FROM (
    SELECT channel_id, changed_at, update_id, change_kind <> 'delete' AS present, name, language
    FROM channel_updates
    UNION ALL
    SELECT channel_id, TIMESTAMPTZ '-infinity', NULL, true, name, language FROM channels
)
QUALIFY row_number() OVER (PARTITION BY channel_id, changed_at ORDER BY update_id DESC) = 1
