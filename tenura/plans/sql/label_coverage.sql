SELECT
    code_column,
    count(code) AS coded_rows,
    count(label) AS labelled_rows,
    count(DISTINCT code) FILTER (label IS NULL) AS unlabelled_codes,
    coalesce(100 * count(label) / nullif(if(code_column = 'branch', count(*), count(code)), 0), 0)
        AS coverage_pct
FROM (
    SELECT
        unnest(['account_category', 'currency', 'industry', 'lob', 'closure_reason', 'branch'])
            AS code_column,
        unnest([account_category, currency, industry, lob, closure_reason, branch]) AS code,
        unnest([lib_category, lib_currency, lib_industry, lib_lob, lib_closure, lib_zone]) AS label
    FROM staging_build
)
GROUP BY code_column
