-- The export with missing values as nulls and every other value as delivered.
SELECT
    line_no,
    CASE
        WHEN NOT regexp_full_match(COLUMNS(* EXCLUDE line_no), '[\t-\r\x85\pZ]*(NULL)?[\t-\r\x85\pZ]*')
        THEN COLUMNS(* EXCLUDE line_no)
    END
FROM account_export
