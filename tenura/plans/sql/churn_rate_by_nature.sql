SELECT nature_client, count(*) AS customers, sum(churn)::BIGINT AS churners, 100 * avg(churn)
    AS churn_rate_pct
FROM churn_target
WHERE nature_client IS NOT NULL
GROUP BY nature_client
HAVING count(*) > 1000
