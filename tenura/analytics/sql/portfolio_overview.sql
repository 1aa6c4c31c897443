SELECT
    zone,
    branch_code,
    coalesce(customer_segment, 'Unknown') AS customer_segment,
    count(*) AS customers,
    count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (high_value_customer) AS high_value_customers,
    sum(account_count)::BIGINT AS accounts,
    coalesce(sum(total_balance), 0) AS total_balance,
    avg(account_count) AS accounts_per_customer,
    100 * count(*) / sum(count(*)) OVER () AS portfolio_share_pct
FROM dashboard_customers
GROUP BY 1, 2, 3
