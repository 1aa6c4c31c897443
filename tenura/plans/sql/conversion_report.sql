SELECT
    job_name,
    column_name,
    max(cells) FILTER (NOT typed) AS present_values,
    max(cells) FILTER (typed) AS converted_values,
    present_values - converted_values AS failed_values,
    coalesce(100 * failed_values / nullif(present_values, 0), 0) AS failure_pct
FROM (
    UNPIVOT (
        SELECT 'staging_build' AS job_name, false AS typed, count(COLUMNS('date|salary|balance|amount|rate'))
        FROM distinct_export
        UNION ALL BY NAME
        SELECT 'staging_build' AS job_name, true AS typed, count(COLUMNS('date|salary|balance|amount|rate'))
        FROM typed_export
        UNION ALL BY NAME
        SELECT 'clean_export' AS job_name, false AS typed, count(COLUMNS('_date|date_')) FROM export_trimmed
        UNION ALL BY NAME
        SELECT 'clean_export' AS job_name, true AS typed, count(COLUMNS('_date|date_')) FROM unfilled_export
    )
    ON COLUMNS(* EXCLUDE (job_name, typed)) INTO NAME column_name VALUE cells
)
GROUP BY job_name, column_name
