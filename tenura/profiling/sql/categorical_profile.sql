SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell NULLS LAST)::INT AS value_rank,
    cell AS category_value,
    count(*) AS occurrences,
    count(cell) OVER whole AS distinct_values,
    100 * sum(count(*) - count(cell)) OVER whole / sum(count(*)) OVER whole AS missing_pct,
    first(cell) OVER (PARTITION BY column_name ORDER BY count(cell) DESC, cell) AS most_frequent
FROM export_cells
WHERE column_name IN (
    'account_status', 'product_status', 'partyclass', 'nationality', 'residence', 'marital_status',
    'nature_client', 'score_kyc', 'currency'
)
GROUP BY column_name, cell
WINDOW whole AS (PARTITION BY column_name)
QUALIFY value_rank <= 10
