SELECT
    column_name,
    count(cell) AS present_values,
    count(*) - count(cell) AS missing_values,
    100 * missing_values / count(*) AS missing_pct,
    count(DISTINCT cell) AS distinct_values,
    missing_pct > 30 AS above_30_pct,
    missing_pct > 50 AS above_50_pct,
    row_number() OVER (ORDER BY count(cell), column_name)::INT AS missing_rank
FROM export_cells
GROUP BY column_name
