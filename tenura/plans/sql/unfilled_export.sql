-- Every export row as the clean export types it.
SELECT
    * EXCLUDE (
        customer_no, account_no, date_of_birth, cust_opening_date, last_review_date, next__review_date,
        acct_opening_date, acct_close_date, salary, acct_balance, amount, fixedrate
    ),
    nullif(regexp_replace(COLUMNS('customer_no|account_no'), '\.0$', ''), ''),
    try_strptime(
        regexp_extract(COLUMNS('_date|date_'), '^((19[0-9]{2}|20[0-9]{2}|2100)[0-9]{4})(\.0)?$', 1), '%Y%m%d'
    )::DATE,
    list_filter(
        [try_cast(regexp_extract(
            COLUMNS('^(salary|acct_balance|amount|fixedrate)$'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS DOUBLE)],
        lambda number: isfinite(number)
    )[1]
FROM export_trimmed
