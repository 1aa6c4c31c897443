SELECT
    branch_code,
    row_number() OVER (
        PARTITION BY branch_code ORDER BY high_value_customer DESC, churn_probability DESC, customer_id
    )::INT AS call_rank,
    customer_id, customer_segment, churn_probability, high_value_customer, total_balance
FROM dashboard_customers
WHERE risk_level = 'HIGH' AND is_active
QUALIFY call_rank <= 20
