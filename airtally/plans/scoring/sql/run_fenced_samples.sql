-- The samples that count toward loyalty, with their entity's quartiles and fences.
SELECT *,
       p25 - fence_multiplier * (p75 - p25) AS lower_bound,
       p75 + fence_multiplier * (p75 - p25) AS upper_bound
FROM (
    SELECT *,
           quantile_cont(viewers, 0.25) OVER (PARTITION BY run, entity) AS p25,
           quantile_cont(viewers, 0.75) OVER (PARTITION BY run, entity) AS p75
    FROM {{run_samples}} s
    SEMI JOIN {{run_eligible_channels}} e USING (run, entity)
    WHERE is_local AND known_game AND viewers IS NOT NULL
)
