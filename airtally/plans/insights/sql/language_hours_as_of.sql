SELECT CAST(date_trunc('week', pulled_day) AS DATE) AS week_start, language AS lang,
       count(*) AS samples, count(DISTINCT s.channel_id) AS channel_count,
       coalesce(sum(viewers), 0) / 6 AS hours_watched
FROM {{dated_samples}} s
ASOF JOIN {{channel_states}} c ON c.channel_id = s.channel_id AND c.changed_at <= s.pulled_at
GROUP BY week_start, lang, present
HAVING bool_and(present AND language IS NOT NULL)
