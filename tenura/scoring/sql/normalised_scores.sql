-- Every row of the score feed with its customer number normalised and its model name trimmed.
SELECT
    * REPLACE (nullif(regexp_replace(customer_no, '\.0$', ''), '') AS customer_no),
    strftime(make_timestamp(epoch_us(scored_at)), '%Y%m%d')::INT AS scoring_date_key
FROM (
    SELECT
        * EXCLUDE (customer_no, model_name),
        nullif(nullif(
            regexp_replace(COLUMNS('customer_no|model_name'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        ''), 'NULL')
    FROM score_feed
)
