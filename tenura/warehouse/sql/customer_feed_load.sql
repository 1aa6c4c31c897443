-- Surrogate keys are the loader's choice and are left out.
WITH fed AS (
    SELECT
        customer_id,
        age,
        CASE
            WHEN age > 65 THEN '65+' WHEN age > 55 THEN '56-65' WHEN age > 45 THEN '46-55'
            WHEN age > 35 THEN '36-45' WHEN age > 25 THEN '26-35' WHEN age > 0 THEN '<=25'
        END AS age_group,
        tenure,
        CASE
            WHEN tenure > 10 THEN '10+' WHEN tenure > 5 THEN '6-10' WHEN tenure > 3 THEN '4-5'
            WHEN tenure > 1 THEN '2-3' WHEN tenure <= 1 THEN '<=1'
        END AS tenure_group,
        salary,
        CASE
            WHEN salary <= quantile_cont(salary, 0.25) OVER () THEN 'LOW'
            WHEN salary <= quantile_cont(salary, 0.5) OVER () THEN 'MEDIUM'
            WHEN salary <= quantile_cont(salary, 0.75) OVER () THEN 'HIGH'
            WHEN salary IS NOT NULL THEN 'VERY_HIGH'
        END AS salary_band,
        customer_segment,
        kyc_status,
        NULL::VARCHAR AS residence_status
    FROM typed_customer_feed
    QUALIFY customer_id IS NOT NULL AND line_no = max(line_no) OVER (PARTITION BY customer_id)
)
SELECT *, if(customer_id IN (SELECT customer_id FROM dwh_customer), 'updated', 'inserted') AS merge_action
FROM fed
UNION ALL BY NAME
SELECT * EXCLUDE (customer_key, created_at, updated_at), 'kept' AS merge_action
FROM dwh_customer ANTI JOIN fed USING (customer_id)
