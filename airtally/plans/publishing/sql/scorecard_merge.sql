SELECT channel_id, arg_max(name, run_date) AS name,
       min(run_date) AS first_run, max(run_date) AS last_run,
       CAST(count(*) AS INTEGER) AS runs_scored,
       arg_max(final_loyalty_score, run_date) AS final_loyalty_score,
       arg_max(loyalty_category, run_date) AS loyalty_category,
       list(loyalty_category ORDER BY run_date DESC)[2] AS previous_category,
       max(run_date) = DATE '2024-04-01' AS is_current
FROM {{scorecard_backfill}}
GROUP BY channel_id
