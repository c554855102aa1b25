WITH labels AS (
    SELECT run_date, channel_id, unnest(['loyalty', 'variety']) AS measure,
           unnest([loyalty_category, variety_cat]) AS band
    FROM {{scorecard_backfill}}
),
moves AS (
    SELECT measure, coalesce(earlier.band, 'Unscored') AS old_label,
           coalesce(later.band, 'Unscored') AS new_label
    FROM (FROM labels WHERE run_date = DATE '2024-03-18') earlier
    FULL JOIN (FROM labels WHERE run_date = DATE '2024-04-01') later USING (channel_id, measure)
)
SELECT *, count(*) AS channel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY measure, old_label) AS share_of_old
FROM moves
GROUP BY measure, old_label, new_label
