WITH ids AS (
    SELECT source, nullif(regexp_replace(nullif(
        regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
    'NULL'), '\.0$', ''), '') AS id
    FROM (
        SELECT 'unique_feed_customer', customer_number FROM customer_feed
        UNION ALL SELECT 'unique_branch_code', account_officer FROM ref_branch
        UNION ALL SELECT 'score_has_customer', customer_no FROM score_feed
        UNION ALL SELECT 'export_has_customer', customer_no FROM account_export
        UNION ALL SELECT 'export_has_branch', branch FROM account_export
        UNION ALL SELECT 'known_customer', customer_id FROM dwh_customer
    ) delivered(source, raw)
    UNION ALL
    SELECT 'unique_score', customer_no || chr(0) || scoring_date_key || model_name FROM normalised_scores
),
counted AS (
    SELECT
        source,
        id,
        count(*) AS uses,
        CASE
            WHEN id IS NULL THEN 0
            WHEN source LIKE 'unique%' THEN uses - 1
            WHEN source = 'export_has_branch'
                THEN if(id IN (SELECT id FROM ids WHERE source = 'unique_branch_code'), 0, uses)
            ELSE if(id IN (SELECT id FROM ids WHERE source = 'known_customer'), 0, uses)
        END AS offending
    FROM ids
    WHERE source != 'known_customer'
    GROUP BY source, id
)
SELECT
    source AS check_name,
    sum(uses)::BIGINT AS checked_rows,
    sum(if(id IS NULL, uses, 0))::BIGINT AS null_rows,
    sum(offending)::BIGINT AS violating_rows,
    count(*) FILTER (offending > 0) AS violating_keys,
    violating_rows = 0 AS passed
FROM counted
GROUP BY source
