WITH runs AS (
    SELECT * REPLACE (
        setting AS run,
        [1, 3, 6][setting // 3 + 1] AS fence_multiplier,
        [6, 18, 36][setting % 3 + 1] AS min_support
    )
    FROM (SELECT *, unnest(range(9)) AS setting FROM {{default_run}})
),
tiers AS MATERIALIZED {{run_loyalty}},
baseline AS (
    SELECT entity, loyalty_category AS usual
    FROM tiers JOIN runs USING (run)
    WHERE fence_multiplier = 3 AND min_support = 18
)
SELECT fence_multiplier, min_support, count(entity) AS scored,
       count(*) FILTER (loyalty_category = 'Low') AS low_count,
       count(*) FILTER (loyalty_category = 'Medium') AS medium_count,
       count(*) FILTER (loyalty_category = 'High') AS high_count,
       count(entity) - count(usual) AS gained,
       (SELECT count(*) FROM baseline) - count(usual) AS lost,
       count(*) FILTER (loyalty_category <> usual) AS moved
FROM runs LEFT JOIN tiers USING (run) LEFT JOIN baseline USING (entity)
GROUP BY fence_multiplier, min_support
