SELECT
    if(field LIKE 'has%', 'product_owned', field) AS dimension,
    group_label,
    count(*) AS total_customers,
    sum(target_churn)::BIGINT AS churn_customers,
    100 * avg(target_churn) AS churn_rate_pct
FROM (
    UNPIVOT (
        SELECT
            target_churn, age_group, customer_segment, kyc_risk_level, review_status, balance_level,
                salary_level,
            CASE
                WHEN nb_accounts > 5 THEN '>5 Accounts' WHEN nb_accounts > 3 THEN '4-5 Accounts'
                WHEN nb_accounts > 1 THEN '2-3 Accounts' ELSE nb_accounts || ' Account'
            END AS account_group,
            CASE
                WHEN customer_tenure_years > 100 THEN NULL
                WHEN customer_tenure_years > 20 THEN '>20 Years'
                WHEN customer_tenure_years > 10 THEN '10-20 Years'
                WHEN customer_tenure_years > 5 THEN '5-10 Years'
                WHEN customer_tenure_years > 2 THEN '2-5 Years'
                WHEN customer_tenure_years >= 0 THEN '<2 Years'
            END AS tenure_group,
            if(has_loan = 1, 'has_loan', NULL) AS has_loan,
            if(has_savings = 1, 'has_savings', NULL) AS has_savings,
            if(has_deposit = 1, 'has_deposit', NULL) AS has_deposit,
            if(has_current_account = 1, 'has_current_account', NULL) AS has_current_account
        FROM status_dataset
    )
    ON COLUMNS(* EXCLUDE target_churn) INTO NAME field VALUE group_label
)
GROUP BY dimension, group_label
