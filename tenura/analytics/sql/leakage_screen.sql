SELECT
    *,
    CASE
        WHEN feature = 'has_active_account' THEN 'forbidden'
        WHEN complete_rows < 1000 OR correlation IS NULL THEN 'skipped'
        WHEN abs(correlation) > 0.3 THEN 'suspect'
        ELSE 'passed'
    END AS verdict
FROM (
    SELECT 'point_in_time' AS dataset, feature_b AS feature, complete_rows, correlation
    FROM feature_correlations
    WHERE feature_a = 'churn' AND feature_b != feature_a
    UNION ALL
    SELECT 'status', feature_b, complete_rows, correlation
    FROM status_pair_correlations
    WHERE feature_a = 'target_churn' AND feature_b != feature_a
)
