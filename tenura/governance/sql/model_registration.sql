SELECT model_version, run_id, 'runs:/' || run_id || '/model' AS model_uri, is_new
FROM (
    SELECT *, false AS is_new FROM recorded_versions
    UNION ALL
    SELECT (SELECT coalesce(max(model_version), 0) + 1 FROM recorded_versions), run_id, true FROM current_run
)
