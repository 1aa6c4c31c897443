-- One staged row per account.
SELECT *
FROM staging_build
WHERE account_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY customer_no NULLS LAST, line_no) = 1
