-- Correlations among the status label and the numeric extraction-day features.
WITH cells AS (
    SELECT *
    FROM (
        SELECT
            customer_no,
            COLUMNS([
                'target_churn', 'age', 'customer_tenure_years', 'nb_accounts', 'active_accounts',
                'has_active_account', 'total_balance', 'avg_balance', 'nb_products', 'account_diversity',
                'active_account_ratio', 'balance_to_salary_ratio', 'nb_branches', 'nb_currencies',
                'days_since_last_review', 'days_to_next_review'
            ])::DOUBLE
        FROM status_dataset
    ) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE customer_no)))
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.number + b.number) AS complete_rows,
    nullif(corr(a.number, b.number), 'NaN') AS correlation
FROM cells a JOIN cells b USING (customer_no)
GROUP BY ALL
