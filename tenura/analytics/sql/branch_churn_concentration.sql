SELECT
    *,
    100 * churners / customers AS churn_rate_pct,
    churners / customers / (SELECT nullif(avg(actual_churn), 0) FROM dashboard_customers) AS lift,
    row_number() OVER ranking::INT AS branch_rank,
    100 * churners / nullif(sum(churners) OVER (), 0) AS churn_share_pct,
    100 * sum(churners) OVER ranking / nullif(sum(churners) OVER (), 0) AS cumulative_share_pct
FROM (
    SELECT branch_code, zone, count(*) AS customers, sum(actual_churn)::BIGINT AS churners
    FROM dashboard_customers
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY churners DESC, branch_code, zone)
