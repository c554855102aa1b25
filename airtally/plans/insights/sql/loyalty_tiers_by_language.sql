WITH scores AS (SELECT DISTINCT lang, name, final_loyalty_score AS score FROM {{scorecard}}),
edges AS (
    SELECT lang, if(count(DISTINCT score) >= 3, 3, 2) AS tier_count,
           quantile_cont(least(score, 1e300), 0.2) AS p20,
           quantile_cont(least(score, 1e300), 0.5) AS p50,
           (min(score) + max(score) FILTER (isfinite(score))) / 2 AS midpoint
    FROM scores
    GROUP BY lang
)
SELECT lang, name, score AS final_loyalty_score, tier_count,
       CASE WHEN isinf(score) THEN 'High'
            WHEN score <= if(tier_count = 3, p20, midpoint) THEN 'Low'
            WHEN tier_count = 3 AND score <= p50 THEN 'Medium'
            ELSE 'High' END AS language_category
FROM scores JOIN edges USING (lang)
