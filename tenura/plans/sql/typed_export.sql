-- The distinct records with dates, numbers and the file flag read.
SELECT
    * EXCLUDE (
        date_of_birth, cust_opening_date, last_review_date, next__review_date, acct_opening_date,
        acct_close_date, startdate, maturitydate, salary, acct_balance, amount, fixedrate, completed_file
    ),
    CASE
        WHEN regexp_full_match(COLUMNS('date'), '[0-9]{8}') AND COLUMNS('date') >= '0001'
        THEN try_strptime(COLUMNS('date'), '%Y%m%d')::DATE
    END,
    list_filter(
        [try_cast(regexp_extract(
            COLUMNS('^(salary|acct_balance|amount|fixedrate)$'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS DOUBLE)],
        lambda number: isfinite(number)
    )[1],
    completed_file IS NOT DISTINCT FROM 'YES' AS completed_file
FROM (
    SELECT * REPLACE (
        regexp_replace(startdate, '^(?s).(.{6})$', '20\1') AS startdate,
        regexp_replace(maturitydate, '^(?s).(.{6})$', '20\1') AS maturitydate
    )
    FROM distinct_export
)
