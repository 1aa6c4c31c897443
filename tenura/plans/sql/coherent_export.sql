-- The typed records after every coherence rule.
SELECT
    * REPLACE (
        CASE WHEN (DATE '2026-02-19' - date_of_birth) / 365.25 BETWEEN 15 AND 100 THEN date_of_birth END
            AS date_of_birth,
        CASE WHEN acct_opening_date <= DATE '2026-02-19' THEN acct_opening_date END AS acct_opening_date,
        CASE WHEN acct_close_date <= DATE '2026-02-19' THEN acct_close_date END AS acct_close_date,
        CASE WHEN cust_opening_date <= DATE '2026-02-19' THEN cust_opening_date END AS cust_opening_date
    ),
    (f.acct_close_date < f.acct_opening_date) IS TRUE AS flag_cloture_avant_ouverture,
    (f.acct_opening_date < f.cust_opening_date) IS TRUE AS flag_compte_avant_client,
    (f.maturitydate < f.startdate) IS TRUE AS flag_echeance_incoherente
FROM floored_export f
