SELECT
    count(*) AS row_count,
    count(*) - (SELECT count(*) FROM distinct_export) AS duplicate_rows,
    count(DISTINCT customer_no) AS customers,
    count(DISTINCT account_no) AS accounts,
    count(account_no) / nullif(customers, 0) AS account_rows_per_customer,
    customers - count(DISTINCT customer_no) FILTER (account_no IS NOT NULL) AS customers_without_account,
    (
        SELECT count(account_no)
        FROM (SELECT account_no FROM export_trimmed GROUP BY ALL HAVING count(DISTINCT customer_no) > 1)
    ) AS shared_accounts,
    (
        SELECT count(account_no) FROM (
            SELECT account_no FROM export_trimmed WHERE account_status = 'Active'
            INTERSECT SELECT account_no FROM export_trimmed WHERE account_status = 'Closed'
        )
    ) AS mixed_status_accounts,
    (
        SELECT count(customer_no) FROM (
            SELECT customer_no FROM export_trimmed WHERE account_status = 'Active'
            INTERSECT SELECT customer_no FROM export_trimmed WHERE account_status = 'Closed'
        )
    ) AS mixed_status_customers
FROM export_trimmed
