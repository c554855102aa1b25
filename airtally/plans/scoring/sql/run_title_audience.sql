-- Each entity's mean audience per title, without outliers.
SELECT run, entity, title, count(*) AS samples, sum(viewers) / count(*) AS mean_viewers,
       count(*) > min_support AS supported
FROM {{run_fenced_samples}}
WHERE viewers BETWEEN lower_bound AND upper_bound AND title IS NOT NULL
GROUP BY run, min_support, entity, title
