SELECT CAST(grouping(lang, variety_cat, loyalty_category) AS INTEGER) AS rolled_up,
       lang, variety_cat, loyalty_category, count(*) AS channel_count, sum(acv) AS total_acv,
       quantile_cont(acv, 0.5) AS median_acv, avg(pct_shooter_airtime) AS mean_shooter_share
FROM {{scorecard}}
GROUP BY CUBE (lang, variety_cat, loyalty_category)
HAVING count(*) > 0
