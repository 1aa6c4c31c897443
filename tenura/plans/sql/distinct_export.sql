-- The first row of each record, trimmed after the comparison.
SELECT *
FROM export_trimmed
WHERE line_no IN (
    SELECT first_line
    FROM (SELECT min(line_no) AS first_line, * EXCLUDE (line_no) FROM export_nulled GROUP BY ALL)
)
