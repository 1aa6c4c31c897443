-- Every export row, trimmed.
SELECT line_no, regexp_replace(COLUMNS(* EXCLUDE line_no), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
FROM export_nulled
