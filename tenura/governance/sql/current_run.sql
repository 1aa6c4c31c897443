-- The latest finished boosted run of the main experiment.
SELECT *
FROM model_runs
WHERE experiment = 'retention_main' AND run_name = 'boosted_trees' AND run_status = 'FINISHED'
ORDER BY start_time DESC, run_id DESC
LIMIT 1
