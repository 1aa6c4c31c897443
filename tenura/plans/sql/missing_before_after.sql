SELECT
    column_name,
    CASE
        WHEN column_name = 'salary' THEN 'MEDIAN'
        WHEN column_name IN ('marital_status', 'nature_client', 'score_kyc', 'completed_file') THEN 'UNKNOWN'
        WHEN column_name LIKE 'product%'
            OR column_name IN ('account_status', 'account_type_desc', 'accountnature', 'currency',
                'closure_reason')
            THEN 'NOT_APPLICABLE'
        ELSE 'NONE'
    END AS treatment,
    line_no - known_before AS missing_before,
    coalesce(100 * missing_before / nullif(line_no, 0), 0) AS missing_before_pct,
    line_no - known_after AS missing_after,
    coalesce(100 * missing_after / nullif(line_no, 0), 0) AS missing_after_pct
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM unfilled_export)
    ON COLUMNS(* EXCLUDE line_no) INTO NAME column_name VALUE known_before
)
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM filled_export)
    ON COLUMNS(* EXCLUDE line_no) INTO NAME column_name VALUE known_after
) USING (column_name, line_no)
