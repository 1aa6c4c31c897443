-- Every row of the customer feed, typed and under the dimension's names.
SELECT
    line_no,
    nullif(regexp_replace(customer_number, '\.0$', ''), '') AS customer_id,
    numbers[1] AS age,
    numbers[2] AS tenure,
    numbers[3] AS salary,
    segment AS customer_segment,
    kyc_level AS kyc_status
FROM (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(cell AS DOUBLE))
                THEN try_cast(cell AS DOUBLE)
            END
            FOR cell IN [customer_age, relationship_duration, estimated_salary]
        ] AS numbers
    FROM (
        SELECT
            line_no,
            nullif(nullif(
                regexp_replace(COLUMNS(* EXCLUDE line_no), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            ''), 'NULL')
        FROM customer_feed
    )
)
