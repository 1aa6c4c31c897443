-- The label of each code's first entry, for all six lists.
SELECT field, trimmed AS code, first(label ORDER BY line_no) AS label
FROM (
    SELECT *, regexp_replace(code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed
    FROM (
        SELECT 'category', line_no, category_id, category_description FROM ref_category
        UNION ALL SELECT 'currency', line_no, currency_code, ccy_name FROM ref_currency
        UNION ALL SELECT 'industry', line_no, industry_code, industry_description FROM ref_industry
        UNION ALL SELECT 'lob', line_no, target_code, target_description FROM ref_lob
        UNION ALL SELECT 'closure', line_no, split(recid, '*')[-1], description FROM ref_closure_reason
        UNION ALL SELECT 'branch', line_no, account_officer, area FROM ref_branch
    ) entries(field, line_no, code, label)
)
GROUP BY field, trimmed
