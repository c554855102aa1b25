WITH appearances AS (
    SELECT channel_id, max(viewers) AS audience, count(*) OVER market - 1 AS rivals,
           max(max(viewers)) OVER market AS best, sum(max(viewers)) OVER market AS everyone
    FROM {{dated_samples}} JOIN channels USING (channel_id)
    WHERE pulled_day BETWEEN DATE '2024-01-02' AND DATE '2024-04-01'
      AND game_id IS NOT NULL AND viewers >= 0 AND language IS NOT NULL
    GROUP BY game_id, language, slot_start, channel_id
    WINDOW market AS (PARTITION BY game_id, language, slot_start)
)
SELECT channel_id, count(*) AS appearances, avg(rivals) AS mean_rivals,
       count(*) FILTER (audience = best) AS times_first,
       sum(audience) / nullif(sum(everyone), 0) AS audience_share
FROM appearances
GROUP BY channel_id
