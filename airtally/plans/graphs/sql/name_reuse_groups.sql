WITH RECURSIVE borne AS (
    SELECT channel_id, nullif(name, '') AS name FROM channels
    UNION
    SELECT channel_id, nullif(name, '') FROM channel_updates
),
reached(origin, channel_id) AS (
    SELECT channel_id, channel_id FROM borne
    UNION
    SELECT origin, namesake.channel_id
    FROM reached JOIN borne USING (channel_id) JOIN borne namesake USING (name)
)
SELECT origin AS channel_id, min(channel_id) AS group_id,
       count(DISTINCT channel_id) AS group_size, count(DISTINCT name) AS group_names
FROM reached JOIN borne USING (channel_id)
GROUP BY origin
