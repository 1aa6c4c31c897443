SELECT
    customer_no,
    salary,
    total_balance,
    min_balance,
    (salary > 0)::INT AS has_positive_salary,
    (total_balance > 0)::INT AS has_positive_balance,
    (min_balance < 0)::INT AS has_negative_balance,
    (total_balance = 0)::INT AS has_zero_total_balance,
    (salary > 5000 OR total_balance > 100000)::INT AS high_value_customer,
    CASE
        WHEN salary <= 0 THEN 'NO_POSITIVE_SALARY' WHEN salary <= 1000 THEN 'LOW'
        WHEN salary <= 3000 THEN 'MEDIUM' WHEN salary <= 10000 THEN 'HIGH' ELSE 'VERY_HIGH'
    END AS salary_level,
    CASE
        WHEN total_balance < 0 THEN 'NEGATIVE' WHEN total_balance = 0 THEN 'ZERO'
        WHEN total_balance <= 1000 THEN 'LOW_POSITIVE' WHEN total_balance <= 10000 THEN 'MEDIUM'
        WHEN total_balance <= 100000 THEN 'HIGH' ELSE 'VERY_HIGH'
    END AS balance_level,
    if(salary > 0 AND isfinite(total_balance / salary), total_balance / salary, 0) AS balance_to_salary_ratio
FROM (SELECT customer_no, coalesce(salary, 0) AS salary FROM first_clean_values)
JOIN snapshot_portfolio USING (customer_no)
