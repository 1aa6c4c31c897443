SELECT
    customer_id,
    date_key AS scoring_date_key,
    model_name, risk_level, branch_code, churn_probability, churn_score,
    flagged AS predicted_churn,
    decision_threshold,
    actual_churn,
    NULL::VARCHAR AS top_risk_factor,
    NULL::VARCHAR AS top_protective_factor
FROM fact_snapshot_load
JOIN current_scores ON customer_no = customer_id
JOIN dim_model_load USING (model_name)
WHERE model_status = 'ACTIVE'
