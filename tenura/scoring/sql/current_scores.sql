SELECT
    customer_no, model_name, score_id, scored_at, churn_probability, flagged,
    round_even(100 * churn_probability, 2) AS churn_score,
    (churn_probability >= 0.5)::INT AS predicted_churn,
    if(predicted_churn = 1, 'CHURN', 'NON_CHURN') AS prediction_label,
    CASE WHEN churn_probability >= 0.5 THEN 'HIGH' WHEN churn_probability >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    CASE
        WHEN churn_probability > 0.7 THEN 'CRITICAL' WHEN churn_probability > 0.5 THEN 'HIGH'
        WHEN churn_probability > 0.3 THEN 'MEDIUM' ELSE 'LOW'
    END AS risk_tier
FROM normalised_scores
WHERE customer_no IS NOT NULL AND model_name IS NOT NULL AND churn_probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY customer_no, model_name ORDER BY scored_at DESC, score_id DESC) = 1
