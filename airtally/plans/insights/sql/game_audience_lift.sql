SELECT title, count(*) AS name_count,
       quantile_cont(mean_viewers / other_titles, 0.25) AS lift_p25,
       quantile_cont(mean_viewers / other_titles, 0.5) AS lift_median,
       quantile_cont(mean_viewers / other_titles, 0.75) AS lift_p75
FROM (
    SELECT *, avg(mean_viewers) OVER (
        PARTITION BY name
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS other_titles
    FROM {{title_audience}}
    WHERE supported
)
WHERE other_titles > 0
GROUP BY title
