WITH means AS (
    SELECT name, genre, sum(viewers) / count(*) AS audience
    FROM {{clean_samples}}
    JOIN (SELECT DISTINCT * FROM game_genres WHERE genre IS NOT NULL) USING (title)
    GROUP BY name, genre
    HAVING count(*) > 18
)
SELECT name, CAST(count(*) AS INTEGER) AS genre_count,
       CASE WHEN count(DISTINCT audience) > 1 THEN avg(audience) / stddev_samp(audience)
            WHEN avg(audience) > 0 THEN 'Infinity'::DOUBLE END AS genre_loyalty,
       first(genre ORDER BY audience DESC, genre) AS best_genre,
       first(genre ORDER BY audience, genre) AS worst_genre
FROM means
GROUP BY name
HAVING count(*) > 1
