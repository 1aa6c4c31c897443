SELECT
    customer_no,
    count(account_no) AS nb_accounts,
    count(*) FILTER (status = 'Active') AS active_accounts,
    count(*) FILTER (status = 'Closed') AS closed_accounts,
    coalesce(sum(balance), 0) AS total_balance,
    coalesce(avg(balance), 0) AS avg_balance,
    coalesce(max(balance), 0) AS max_balance,
    coalesce(min(balance), 0) AS min_balance,
    count(DISTINCT category) AS account_diversity,
    (nb_accounts > 1)::INT AS has_multiple_accounts,
    (active_accounts > 0)::INT AS has_active_account,
    (closed_accounts > 0)::INT AS has_closed_account,
    if(nb_accounts > 0, active_accounts / nb_accounts, 0) AS active_account_ratio
FROM (SELECT customer_no FROM first_clean_values)
LEFT JOIN (
    SELECT
        customer_no,
        account_no,
        min(account_status) FILTER (account_status IN ('Active', 'Closed')) AS status,
        arg_min(acct_balance, line_no) AS balance,
        arg_min(account_category, line_no) AS category
    FROM clean_export
    WHERE account_no IS NOT NULL
    GROUP BY customer_no, account_no
) USING (customer_no)
GROUP BY customer_no
