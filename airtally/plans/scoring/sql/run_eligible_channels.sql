-- Channels with a name, a language and more than 30 hours on air.
SELECT run, run_date, channel_id, entity, name, lang, avg(viewers) AS acv,
       count(*) FILTER (title IN (SELECT title FROM title_lists WHERE list_name = 'shooter'))
           / count(*) AS pct_shooter_airtime
FROM {{run_samples}}
WHERE is_recent AND name IS NOT NULL AND lang IS NOT NULL
GROUP BY run, run_date, channel_id, entity, name, lang
HAVING count(*) > 180
