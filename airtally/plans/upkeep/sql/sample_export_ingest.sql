WITH lines AS (
    SELECT line_id, regexp_replace(raw_line, '\r$', '') AS line, string_split(line, ',') AS fields,
           regexp_extract(
               fields[4],
               '^(\d{4}-\d\d-\d\d) (\d\d):(\d\d):(\d\d)(\.\d{1,6})?([+-]\d\d)$',
               ['day', 'hours', 'minutes', 'seconds', 'fraction', 'zone']
           ) AS written
    FROM peek_export
),
judged AS (
    SELECT *,
           CASE WHEN line IS NULL OR line = '' THEN 'blank'
                WHEN line = 'channel_id,game_id,viewers,pulled_at' THEN 'header'
                WHEN len(fields) <> 4 THEN 'bad_shape'
                WHEN NOT (regexp_full_match(fields[1], '\d{1,18}')
                          AND regexp_full_match(fields[2], '\d{0,18}')
                          AND regexp_full_match(fields[3], '\d{0,18}')) THEN 'bad_number'
                WHEN TRY_CAST(written.day AS DATE) >= DATE '0001-01-01'
                     AND written.hours < '24' AND written.minutes < '60' AND written.seconds < '60'
                     AND abs(TRY_CAST(written.zone AS INTEGER)) <= 14 THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM lines
)
SELECT line_id, status,
       if(status = 'ok', TRY_CAST(fields[1] AS BIGINT), NULL) AS channel_id,
       if(status = 'ok', TRY_CAST(fields[2] AS BIGINT), NULL) AS game_id,
       if(status = 'ok', TRY_CAST(fields[3] AS BIGINT), NULL) AS viewers,
       if(status = 'ok', TRY_CAST(fields[4] AS TIMESTAMPTZ), NULL) AS pulled_at
FROM judged
