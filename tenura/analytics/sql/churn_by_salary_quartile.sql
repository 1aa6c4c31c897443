SELECT
    ['Low', 'Medium-Low', 'Medium-High', 'High'][group_order] AS salary_group,
    group_order,
    min(salaire) AS min_salary,
    max(salaire) AS max_salary,
    count(*) AS total_customers,
    sum(churn)::BIGINT AS churn_customers,
    100 * avg(churn) AS churn_rate_pct
FROM (
    SELECT *, 1 + len(list_filter(edges, lambda edge: salaire > edge))::INT AS group_order
    FROM (
        SELECT salaire, churn, quantile_cont(salaire, [0.25, 0.5, 0.75]) OVER () AS edges
        FROM modelling_dataset
        WHERE salaire IS NOT NULL
    )
)
GROUP BY group_order
