WITH RECURSIVE passes(channel_id, passes_made, remaining) AS (
    SELECT channel_id, 0, list(viewers)
    FROM {{local_samples}}
    WHERE channel_id IS NOT NULL AND viewers IS NOT NULL
    GROUP BY channel_id
    UNION ALL
    SELECT channel_id, passes_made + 1,
           list_filter(remaining, lambda v: v >= 4 * p25 - 3 * p75 AND v <= 4 * p75 - 3 * p25)
               AS inside
    FROM (
        SELECT *, list_aggregate(remaining, 'quantile_cont', 0.25) AS p25,
               list_aggregate(remaining, 'quantile_cont', 0.75) AS p75
        FROM passes
    )
    WHERE len(inside) < len(remaining)
)
SELECT channel_id, max(len(remaining)) AS samples, min(len(remaining)) AS kept,
       max(passes_made) AS rounds, list_avg(arg_max(remaining, passes_made)) AS clean_acv,
       list_max(arg_max(remaining, passes_made)) AS max_kept
FROM passes
GROUP BY channel_id
