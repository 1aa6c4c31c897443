-- Each customer's first known value of every field of the clean export.
SELECT customer_no, arg_min(COLUMNS(* EXCLUDE (customer_no, line_no)), line_no)
FROM clean_export
WHERE customer_no IS NOT NULL
GROUP BY customer_no
