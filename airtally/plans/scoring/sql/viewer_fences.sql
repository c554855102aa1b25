WITH runs AS {{default_run}}
SELECT name, count(*) AS samples, p25, p75, p75 - p25 AS iqr, lower_bound, upper_bound,
       count(*) FILTER (viewers < lower_bound) AS too_low,
       count(*) FILTER (viewers > upper_bound) AS too_high
FROM {{run_fenced_samples}}
GROUP BY name, p25, p75, lower_bound, upper_bound
