SELECT
    customer_no,
    first(account_status ORDER BY line_no) AS account_status,
    bool_or(account_no IS NOT NULL AND account_status = 'Active')::INT AS has_active_account,
    (first(account_status ORDER BY line_no) = 'Closed' AND has_active_account = 0)::INT AS target_churn
FROM clean_export
WHERE customer_no IS NOT NULL
GROUP BY customer_no
