-- Every export row as the clean export fills it.
SELECT
    line_no, customer_no, nationality, residence,
    coalesce(marital_status, 'UNKNOWN') AS marital_status,
    date_of_birth, cust_opening_date,
    coalesce(nature_client, 'UNKNOWN') AS nature_client,
    partyclass, industry, lob,
    coalesce(salary, median(salary) OVER ()) AS salary,
    coalesce(score_kyc, 'UNKNOWN') AS score_kyc,
    coalesce(completed_file, 'UNKNOWN') AS completed_file,
    last_review_date, next__review_date, branch, account_no,
    coalesce(account_status, 'NOT_APPLICABLE') AS account_status,
    account_category,
    coalesce(account_type_desc, 'NOT_APPLICABLE') AS account_type_desc,
    coalesce(accountnature, 'NOT_APPLICABLE') AS accountnature,
    coalesce(currency, 'NOT_APPLICABLE') AS currency,
    acct_opening_date, acct_close_date,
    coalesce(closure_reason, 'NOT_APPLICABLE') AS closure_reason,
    acct_balance,
    coalesce(product_group, 'NOT_APPLICABLE') AS product_group,
    coalesce(product_line, 'NOT_APPLICABLE') AS product_line,
    coalesce(product, 'NOT_APPLICABLE') AS product,
    coalesce(product_status, 'NOT_APPLICABLE') AS product_status,
    amount, fixedrate, startdate, maturitydate
FROM unfilled_export
