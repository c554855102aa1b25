WITH aired AS (
    SELECT title, samples, lower(regexp_replace(title, '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM {{recent_titles}}
    WHERE NOT is_mapped
),
entries AS (
    SELECT title AS lookup_title, genre,
           lower(regexp_replace(title, '[^A-Za-z0-9]', '', 'g')) AS lookup_folded
    FROM game_genres
    WHERE genre IS NOT NULL
)
SELECT title, lookup_title, genre,
       CAST(levenshtein(folded, lookup_folded) AS INTEGER) AS distance, samples
FROM aired JOIN entries ON levenshtein(folded, lookup_folded) <= 2
WHERE folded <> '' AND lookup_folded <> ''
QUALIFY row_number() OVER (PARTITION BY title ORDER BY distance, lookup_title, genre) = 1
