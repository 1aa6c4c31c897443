-- Run ids are the tracker's choice and are left out.
SELECT
    model_name AS run_name,
    metric_name,
    metric_value,
    'retention_main' AS experiment,
    'FINISHED' AS run_status,
    '0.2' AS test_size,
    '42' AS random_state,
    (SELECT count(*) FROM model_runs) + (SELECT count(*) FROM model_comparison) AS store_runs
FROM model_comparison UNPIVOT INCLUDE NULLS (
    metric_value FOR metric_name IN (accuracy, precision_score, recall_score, f1_score, roc_auc, pr_auc)
)
