SELECT
    column_name,
    count(*) - count(cell) AS missing_values,
    count(cell) - count(number) AS non_numeric,
    min(number) AS minimum,
    max(number) AS maximum,
    count(*) FILTER (number < 0) AS negative_values,
    count(*) FILTER (floor(number / 10000) < 1900) AS before_1900,
    count(*) FILTER (floor(number / 10000) > 2026) AS future_values
FROM export_cells
WHERE column_name LIKE '%date%'
GROUP BY column_name
