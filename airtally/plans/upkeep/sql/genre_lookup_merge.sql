WITH kept AS (
    SELECT DISTINCT title, genre FROM game_genres WHERE title IS NOT NULL AND genre IS NOT NULL
),
uploaded AS (
    SELECT title, arg_max(genre, line_no) AS genre
    FROM {{genre_file_load}}
    WHERE status = 'ok'
    GROUP BY title
),
merged AS (
    SELECT title, genre,
           CASE WHEN old_genres IS NULL THEN 'inserted'
                WHEN old_genres = [genre] THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM uploaded
    LEFT JOIN (SELECT title, list(genre) AS old_genres FROM kept GROUP BY title) USING (title)
    UNION ALL
    SELECT title, genre, 'unchanged' FROM kept ANTI JOIN uploaded USING (title)
)
SELECT title, genre, outcome, coalesce(samples, 0) AS samples
FROM merged LEFT JOIN {{recent_titles}} USING (title)
