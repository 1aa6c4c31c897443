-- Every cell of the export as delivered, trimmed, and as a number.
SELECT
    column_name,
    cell,
    regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
    CASE
        WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(trimmed AS DOUBLE))
        THEN try_cast(trimmed AS DOUBLE)
    END AS number
FROM export_nulled UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
