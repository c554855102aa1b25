-- The settings of one run. The definitions named run_* work out each row of a table "runs" alone.
SELECT 0 AS run, DATE '2024-04-01' AS run_date, true AS by_name, true AS whole_hours,
       3 AS fence_multiplier, 18 AS min_support
