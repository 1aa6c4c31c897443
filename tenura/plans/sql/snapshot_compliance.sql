SELECT
    customer_no,
    upper(score_kyc) AS kyc_risk_level,
    (upper(completed_file) = 'YES')::INT AS file_completed_flag,
    (kyc_risk_level = 'LR')::INT AS low_kyc_risk,
    (kyc_risk_level = 'MR')::INT AS medium_kyc_risk,
    (kyc_risk_level IN ('H1', 'H2', 'H3'))::INT AS high_kyc_risk,
    (kyc_risk_level IN ('H2', 'H3'))::INT AS very_high_kyc_risk,
    (DATE '2026-02-19' - last_review_date)::INT AS days_since_last_review,
    (next__review_date - DATE '2026-02-19')::INT AS days_to_next_review,
    if(days_to_next_review < 0, 1, 0) AS review_overdue,
    (last_review_date IS NOT NULL)::INT AS has_review_history,
    (next__review_date IS NOT NULL)::INT AS has_next_review_date,
    CASE
        WHEN days_to_next_review IS NULL THEN 'UNKNOWN'
        WHEN days_to_next_review < 0 THEN 'OVERDUE'
        WHEN days_to_next_review <= 30 THEN 'DUE_WITHIN_30_DAYS'
        WHEN days_to_next_review <= 90 THEN 'DUE_WITHIN_90_DAYS'
        WHEN days_to_next_review <= 365 THEN 'DUE_WITHIN_ONE_YEAR'
        ELSE 'PLANNED_LATER'
    END AS review_status
FROM first_clean_values
