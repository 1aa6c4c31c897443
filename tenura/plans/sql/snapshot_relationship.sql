SELECT
    customer_no,
    count(*) FILTER (field = 'branch') AS nb_branches,
    count(*) FILTER (field = 'industry') AS nb_industries,
    count(*) FILTER (field = 'lob') AS nb_lob,
    count(*) FILTER (field = 'currency') AS nb_currencies,
    coalesce(first(code ORDER BY uses DESC, code) FILTER (field = 'branch'), 'UNKNOWN') AS main_branch,
    coalesce(first(code ORDER BY uses DESC, code) FILTER (field = 'industry'), 'UNKNOWN') AS main_industry,
    coalesce(first(code ORDER BY uses DESC, code) FILTER (field = 'lob'), 'UNKNOWN') AS main_lob,
    coalesce(first(code ORDER BY uses DESC, code) FILTER (field = 'currency'), 'UNKNOWN') AS main_currency,
    (nb_branches > 1)::INT AS is_multi_branch,
    (nb_currencies > 1)::INT AS is_multi_currency
FROM first_clean_values
LEFT JOIN (
    SELECT customer_no, field, code, count(*) AS uses
    FROM (
        UNPIVOT (SELECT customer_no, branch, industry, lob, currency FROM clean_export)
        ON branch, industry, lob, currency INTO NAME field VALUE code
    )
    WHERE code NOT IN ('UNKNOWN', 'NOT_APPLICABLE', '<NA>')
    GROUP BY ALL
) USING (customer_no)
GROUP BY customer_no
