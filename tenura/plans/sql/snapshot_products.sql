SELECT
    customer_no,
    count(DISTINCT nullif(upper(product), 'NOT_APPLICABLE')) AS nb_products,
    count(DISTINCT nullif(upper(product_group), 'NOT_APPLICABLE')) AS nb_product_groups,
    count(DISTINCT nullif(upper(product_line), 'NOT_APPLICABLE')) AS nb_product_lines,
    nb_products + nb_product_groups + nb_product_lines AS product_diversity,
    bool_or(regexp_matches(words, 'CREDIT|CRD|LOAN|LENDING|AVANCE'))::INT AS has_loan,
    bool_or(regexp_matches(words, 'EPARGNE|SAVING'))::INT AS has_savings,
    bool_or(regexp_matches(words, 'DEPOT|DEPOSIT|PLACEMENT'))::INT AS has_deposit,
    bool_or(regexp_matches(words, 'COMPTE COURANT|CURRENT\.ACCT|CUR\.ACCT'))::INT AS has_current_account
FROM (
    SELECT *, upper(concat_ws(' ', product, product_group, product_line, account_type_desc,
        accountnature)) AS words
    FROM clean_export
)
WHERE customer_no IS NOT NULL
GROUP BY customer_no
