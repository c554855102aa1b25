SELECT channel_id, name, language, update_id AS last_update_id
FROM {{channel_states}}
QUALIFY changed_at = max(changed_at) OVER (PARTITION BY channel_id) AND present
