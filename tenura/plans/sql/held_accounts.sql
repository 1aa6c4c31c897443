-- The target customers' accounts that existed on the reference date.
SELECT *
FROM chosen_accounts
WHERE customer_no IN (SELECT customer_no FROM churn_target)
    AND (acct_opening_date > DATE '2024-12-31') IS NOT TRUE
