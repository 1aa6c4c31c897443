SELECT *, max(missing_pct) FILTER (outcome = 'open') OVER (PARTITION BY attribute) AS open_missing_pct
FROM (
    SELECT
        outcome, attribute, count(*) AS accounts, count(*) FILTER (missing) AS missing_accounts,
        100 * missing_accounts / accounts AS missing_pct
    FROM (
        SELECT
            coalesce('closed_' || year(acct_close_date), 'open') AS outcome,
            unnest(['acct_balance', 'currency', 'account_category', 'acct_opening_date', 'product_line'])
                AS attribute,
            unnest([
                acct_balance IS NULL, currency IS NULL, account_category IS NULL,
                acct_opening_date IS NULL, product_line IS NULL
            ]) AS missing
        FROM chosen_accounts
    )
    GROUP BY outcome, attribute
)
