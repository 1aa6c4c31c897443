SELECT
    quality_dimension,
    findings::BIGINT AS findings,
    if(findings > 0, 'Warning', 'Good') AS status,
    severity,
    if(findings > 0, points, 0) AS penalty,
    (100 - sum(if(findings > 0, points, 0)) OVER ())::INT AS quality_score
FROM (
    SELECT 'missing_values', missing_cells, 'Medium', 15
    FROM dataset_inventory WHERE dataset = 'account_export'
    UNION ALL
    SELECT 'duplicate_rows', duplicate_rows, 'High', 10
    FROM dataset_inventory WHERE dataset = 'account_export'
    UNION ALL SELECT 'invalid_dates', sum(before_1900 + future_values), 'High', 10 FROM raw_date_quality
    UNION ALL SELECT 'outliers', sum(outliers), 'Medium', 5 FROM numeric_outlier_profile
) graded(quality_dimension, findings, severity, points)
