WITH runs AS (SELECT * REPLACE (false AS by_name, false AS whole_hours) FROM {{default_run}})
SELECT * EXCLUDE (run_date) FROM {{run_scorecards}}
