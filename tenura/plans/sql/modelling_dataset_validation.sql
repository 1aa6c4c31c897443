SELECT
    churn,
    if(churn = 1, 'Churn', 'Non Churn') AS class_label,
    count(*) AS customers,
    count(DISTINCT customer_no) AS distinct_customers,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM modelling_dataset
GROUP BY churn
