SELECT
    customer_no,
    round((DATE '2026-02-19' - date_of_birth) / 365.25::DOUBLE) + 0 AS age,
    CASE
        WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
        WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65'
        WHEN age <= 120 THEN '65+'
    END AS age_group,
    round((DATE '2026-02-19' - cust_opening_date) / 365.25::DOUBLE, 1) + 0 AS customer_tenure_years,
    if(nationality = 'TN', 1, 0) AS is_tunisian,
    if(residence = 'TN', 1, 0) AS is_resident,
    partyclass AS customer_segment,
    marital_status AS marital_status_group
FROM first_clean_values
