-- The titles aired in the trailing window.
SELECT title, count(*) AS samples, count(DISTINCT channel_id) AS channel_count,
       coalesce(sum(viewers), 0) AS viewer_sum,
       EXISTS (FROM game_genres l WHERE l.title = g.title AND genre IS NOT NULL) AS is_mapped
FROM {{recent_samples}} JOIN games g USING (game_id)
WHERE title IS NOT NULL
GROUP BY title
