-- Each entity's loyalty score and tier. A large number stands in for infinity in the edges.
WITH raw AS (
    SELECT run, entity, count(*) AS title_count,
           CASE WHEN count(DISTINCT mean_viewers) > 1
                THEN avg(mean_viewers) / stddev_samp(mean_viewers)
                WHEN avg(mean_viewers) > 0 THEN 'Infinity'::DOUBLE END AS raw_score
    FROM {{run_title_audience}}
    WHERE supported
    GROUP BY run, entity
    HAVING count(*) > 1
),
scored AS (
    SELECT *, (raw_score - 3.119576806) / 1.62 AS score FROM raw WHERE raw_score IS NOT NULL
),
edges AS (
    SELECT run, count(DISTINCT score) >= 3 AS has_three,
           quantile_cont(least(score, 1e300), 0.2) AS p20,
           quantile_cont(least(score, 1e300), 0.5) AS p50,
           (min(score) + max(score) FILTER (isfinite(score))) / 2 AS midpoint
    FROM scored
    GROUP BY run
)
SELECT run, entity, title_count, raw_score, score AS final_loyalty_score,
       CASE WHEN isinf(score) THEN 'High'
            WHEN score <= if(has_three, p20, midpoint) THEN 'Low'
            WHEN has_three AND score <= p50 THEN 'Medium'
            ELSE 'High' END AS loyalty_category
FROM scored JOIN edges USING (run)
