SELECT
    column_name,
    count(day) AS known_values,
    count(*) - count(day) AS missing_values,
    min(day) AS earliest,
    max(day) AS latest
FROM (SELECT COLUMNS('date') FROM staging_build) UNPIVOT INCLUDE NULLS (day FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
