-- The runs that carry a usable version number.
SELECT registered_version::INT AS model_version, run_id
FROM model_runs
WHERE regexp_full_match(registered_version, '[0-9]{1,9}')
