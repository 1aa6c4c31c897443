SELECT
    dataset,
    count(*) AS total_customers,
    count(*) FILTER (churn = 1) AS churn_customers,
    count(*) FILTER (churn = 0) AS non_churn_customers,
    100 * avg(churn) AS churn_rate_pct
FROM (
    SELECT 'point_in_time' AS dataset, churn FROM modelling_dataset
    UNION ALL SELECT 'status', target_churn FROM status_churn_target
)
GROUP BY dataset
