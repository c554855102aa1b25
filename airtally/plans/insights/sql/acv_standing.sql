WITH sizes AS (
    SELECT channel_id, language AS lang, sum(viewers) / count(*) AS acv
    FROM {{recent_samples}} JOIN channels USING (channel_id)
    WHERE viewers IS NOT NULL AND language IS NOT NULL
    GROUP BY channel_id, language
)
SELECT *, rank() OVER (ORDER BY acv DESC) AS overall_rank,
       rank() OVER (PARTITION BY lang ORDER BY acv DESC) AS language_rank,
       coalesce(sum(acv) OVER (ORDER BY acv DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0)
           / nullif(sum(acv) OVER (), 0) AS audience_above
FROM sizes
