-- Surrogate keys are the loader's choice and are left out.
SELECT
    model_name,
    'current' AS model_version,
    if(model_name = 'boosted_trees', threshold, NULL) AS decision_threshold,
    roc_auc, pr_auc, precision_score, recall_score, f1_score,
    if(model_name = 'boosted_trees', 'ACTIVE', 'CANDIDATE') AS model_status
FROM model_comparison
JOIN threshold_inference USING (model_name)
WHERE chosen
