SELECT
    * REPLACE (try_cast(tenure AS DECIMAL(10, 2)) AS tenure),
    NULL::VARCHAR AS marital_status,
    NULL::VARCHAR AS customer_type,
    NULL::VARCHAR AS kyc_score,
    NULL::VARCHAR AS file_status,
    NULL::VARCHAR AS review_status,
    NULL::BOOLEAN AS is_tunisian,
    NULL::BOOLEAN AS is_resident,
    NULL::BOOLEAN AS completed_file
FROM dwh_customer
