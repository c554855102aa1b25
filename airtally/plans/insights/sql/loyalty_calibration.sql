WITH runs AS {{default_run}},
scores AS (
    SELECT unnest([
               CASE WHEN title_count = 2 THEN '2' WHEN title_count < 5 THEN '3-4' ELSE '5+' END,
               'all'
           ]) AS title_band,
           raw_score, if(isfinite(raw_score), raw_score, NULL) AS finite
    FROM {{run_loyalty}}
)
SELECT title_band, count(*) AS name_count, count(*) - count(finite) AS infinite_count,
       count(*) FILTER (raw_score > 3.119576806) AS above_centre,
       avg(finite) AS raw_mean, stddev_samp(finite) AS raw_std,
       quantile_cont(finite, 0.5) AS raw_median,
       quantile_cont(finite, 0.75) - quantile_cont(finite, 0.25) AS raw_iqr
FROM scores
GROUP BY title_band
