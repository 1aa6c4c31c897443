-- The snapshot fact with each customer's segment and score.
SELECT
    f.* REPLACE (coalesce(f.zone, 'Unknown') AS zone, coalesce(f.branch_code, 'Unknown') AS branch_code),
    customer_segment,
    coalesce(risk_level, 'UNSCORED') AS risk_level,
    churn_probability,
    predicted_churn
FROM fact_snapshot_load f
JOIN dim_customer_load USING (customer_id)
LEFT JOIN fact_scoring_load USING (customer_id)
