SELECT
    customer_no AS customer_id,
    20260219 AS date_key,
    branch_code,
    zone,
    nb_comptes AS account_count,
    total_balance, avg_balance, active_accounts, active_account_ratio,
    churn AS actual_churn,
    (has_active_account = 1) IS TRUE AS is_active,
    (high_value_customer = 1) IS TRUE AS high_value_customer
FROM modelling_dataset
LEFT JOIN customer_snapshot_features USING (customer_no)
LEFT JOIN dim_branch_load ON branch_code = regexp_replace(main_branch, '\.0$', '')
