SELECT channel_id, name, lang,
       coalesce(sum(airtime) FILTER (is_nongaming), 0) AS nongaming_airtime,
       coalesce(sum(airtime) FILTER (is_shooter), 0) AS shooter_airtime,
       coalesce(sum(hours_watched) FILTER (is_nongaming), 0) AS nongaming_hw,
       coalesce(sum(hours_watched) FILTER (is_shooter), 0) AS shooter_hw,
       sum(airtime) AS total_airtime,
       coalesce(sum(hours_watched), 0) AS total_hw,
       shooter_hw / nullif(total_hw, 0) AS pct_shooter,
       1 - pct_shooter AS pct_nonshooter,
       nongaming_hw / nullif(total_hw, 0) AS pct_non_gaming,
       shooter_airtime / total_airtime AS pct_shooter_airtime,
       1 - pct_shooter_airtime AS pct_nonshooter_airtime
FROM {{channel_game_activity}}
WHERE name IS NOT NULL AND lang IS NOT NULL
GROUP BY channel_id, name, lang
HAVING round(sum(airtime) * 6) > 180
