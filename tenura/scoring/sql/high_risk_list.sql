SELECT
    row_number() OVER (ORDER BY churn_probability DESC, customer_no) AS risk_rank,
    customer_no, churn_probability, churn_score, risk_tier
FROM current_scores
WHERE model_name = 'boosted_trees' AND churn_probability > 0.5
