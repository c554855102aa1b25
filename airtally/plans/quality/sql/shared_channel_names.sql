WITH named AS (
    SELECT channel_id, name, coalesce(samples, 0) AS samples,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name_key
    FROM channels LEFT JOIN {{channel_acv}} USING (channel_id)
    WHERE name IS NOT NULL
)
SELECT channel_id, name, name_key,
       count(*) OVER (PARTITION BY name_key) AS similar_names,
       count(*) OVER (PARTITION BY name) AS same_names,
       samples, samples / nullif(sum(samples) OVER (PARTITION BY name), 0) AS pooled_share
FROM named
QUALIFY similar_names > 1
