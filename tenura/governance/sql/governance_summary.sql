SELECT
    run_id,
    run_name,
    experiment,
    strftime(make_timestamp(epoch_us(start_time)), '%d/%m/%Y %H:%M') AS started,
    coalesce(round_even(COLUMNS('accuracy|_score|_auc'), 4), 0),
    latest_version,
    if(latest_version IS NULL, 'NOT_REGISTERED', 'REGISTERED') AS registry_status,
    0.5::DOUBLE AS decision_threshold
FROM (
    SELECT *, unnest(metrics), (SELECT max(model_version) FROM recorded_versions) AS latest_version
    FROM current_run
)
