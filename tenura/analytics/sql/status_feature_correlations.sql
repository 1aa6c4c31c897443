SELECT
    *,
    CASE
        WHEN feature_a = 'target_churn' AND feature_b != 'target_churn' AND correlation IS NOT NULL
        THEN row_number() OVER (
            PARTITION BY feature_a, feature_b = 'target_churn' ORDER BY correlation DESC NULLS LAST, feature_b
        )
    END::INT AS churn_rank
FROM status_pair_correlations
WHERE 'has_active_account' NOT IN (feature_a, feature_b)
