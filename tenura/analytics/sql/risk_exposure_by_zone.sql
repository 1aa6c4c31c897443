SELECT
    zone,
    risk_level,
    count(*) AS customers,
    count(*) FILTER (predicted_churn = 1) AS flagged_customers,
    count(*) FILTER (high_value_customer) AS high_value_customers,
    coalesce(sum(d.total_balance), 0) AS total_balance,
    coalesce(sum(d.total_balance) FILTER (high_value_customer), 0) AS high_value_balance,
    avg(churn_probability) AS avg_probability,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY zone) AS zone_share_pct
FROM dashboard_customers d
GROUP BY zone, risk_level
