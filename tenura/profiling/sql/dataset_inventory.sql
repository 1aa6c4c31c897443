SELECT
    dataset,
    count(*) AS row_count,
    max(len(cells))::INT AS column_count,
    sum(len(cells) - list_count(cells))::BIGINT AS missing_cells,
    count(*) - count(DISTINCT cells) AS duplicate_rows
FROM (
    SELECT
        dataset,
        [if(regexp_full_match(cell, '[\t-\r\x85\pZ]*(NULL)?[\t-\r\x85\pZ]*'), NULL, cell)
            FOR cell IN raw] AS cells
    FROM (
        SELECT 'account_export', [*COLUMNS(* EXCLUDE line_no)] FROM account_export
        UNION ALL SELECT 'ref_category', [*COLUMNS(* EXCLUDE line_no)] FROM ref_category
        UNION ALL SELECT 'ref_currency', [*COLUMNS(* EXCLUDE line_no)] FROM ref_currency
        UNION ALL SELECT 'ref_industry', [*COLUMNS(* EXCLUDE line_no)] FROM ref_industry
        UNION ALL SELECT 'ref_lob', [*COLUMNS(* EXCLUDE line_no)] FROM ref_lob
        UNION ALL SELECT 'ref_closure_reason', [*COLUMNS(* EXCLUDE line_no)] FROM ref_closure_reason
        UNION ALL SELECT 'ref_branch', [*COLUMNS(* EXCLUDE line_no)] FROM ref_branch
    ) delivered(dataset, raw)
)
GROUP BY dataset
