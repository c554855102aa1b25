WITH turns AS (
    SELECT * FROM {{channel_states}}
    WINDOW timeline AS (PARTITION BY channel_id ORDER BY changed_at)
    QUALIFY present IS DISTINCT FROM lag(present) OVER timeline
         OR name IS DISTINCT FROM lag(name) OVER timeline
         OR language IS DISTINCT FROM lag(language) OVER timeline
)
SELECT channel_id, CAST(count(*) FILTER (present) OVER timeline AS INTEGER) AS version_no,
       name, language, if(isfinite(changed_at), changed_at, NULL) AS valid_from,
       lead(changed_at) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY channel_id ORDER BY changed_at)
QUALIFY present
