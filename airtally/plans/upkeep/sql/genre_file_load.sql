WITH lines AS (
    SELECT line_no, regexp_replace(regexp_replace(raw_line, '^\x{FEFF}', ''), '\r$', '') AS line,
           regexp_extract(
               line,
               '^(?:"((?:[^"]|"")*)"|([^",]*))(,)(?:"((?:[^"]|"")*)"|([^",]*))$',
               ['quoted_title', 'plain_title', 'comma', 'quoted_genre', 'plain_genre']
           ) AS parts
    FROM genre_upload
),
judged AS (
    SELECT line_no,
           concat(replace(parts.quoted_title, '""', '"'), parts.plain_title) AS title,
           concat(replace(parts.quoted_genre, '""', '"'), parts.plain_genre) AS genre,
           CASE WHEN line IS NULL OR line = '' THEN 'blank'
                WHEN parts.comma IS DISTINCT FROM ',' THEN 'malformed'
                WHEN title = 'Game' AND genre = 'Primary Genre' THEN 'header'
                WHEN title = '' OR genre = '' THEN 'incomplete'
                ELSE 'ok' END AS status
    FROM lines
)
SELECT line_no, status,
       if(status = 'ok', title, NULL) AS title, if(status = 'ok', genre, NULL) AS genre
FROM judged
