WITH runs AS (
    SELECT * REPLACE (age AS run, run_date - 14 * age AS run_date)
    FROM (SELECT *, unnest([0, 1, 2]) AS age FROM {{default_run}})
)
SELECT * FROM {{run_scorecards}}
