-- The typed records without standard dates before 1900.
SELECT
    * EXCLUDE (
        date_of_birth, cust_opening_date, last_review_date, next__review_date, acct_opening_date,
        acct_close_date
    ),
    CASE WHEN year(COLUMNS('_date|date_')) >= 1900 THEN COLUMNS('_date|date_') END
FROM typed_export
