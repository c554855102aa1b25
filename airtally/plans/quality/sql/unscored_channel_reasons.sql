WITH titles AS (
    SELECT name, count(*) AS title_count FROM {{title_audience}} WHERE supported GROUP BY name
)
SELECT channel_id, coalesce(live.samples, 0) AS samples,
       CASE WHEN channels.channel_id IS NULL THEN 'not_registered'
            WHEN name IS NULL THEN 'no_name'
            WHEN language IS NULL THEN 'no_language'
            WHEN live.samples IS NULL THEN 'not_live'
            WHEN live.samples <= 180 THEN 'low_airtime'
            WHEN coalesce(title_count, 0) < 2 THEN 'too_few_titles'
            WHEN loyalty_category IS NULL THEN 'undefined_score'
            ELSE 'scored' END AS reason
FROM channels
FULL JOIN {{channel_acv}} live USING (channel_id)
LEFT JOIN titles USING (name)
LEFT JOIN {{loyalty_scores}} USING (name)
WHERE channel_id IS NOT NULL
