SELECT
    column_name AS key_column,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, trimmed)::INT AS key_rank,
    trimmed AS key_value,
    count(*) AS occurrences
FROM export_cells
WHERE column_name IN ('customer_no', 'account_no') AND trimmed IS NOT NULL
GROUP BY column_name, trimmed
QUALIFY key_rank <= 20
