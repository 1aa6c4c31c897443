SELECT
    model_name,
    from_level,
    risk_level AS to_level,
    count(*) AS customers,
    avg(churn_probability - earliest) AS mean_change,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY model_name, from_level) AS from_level_share_pct
FROM current_scores
JOIN (
    SELECT
        customer_no,
        model_name,
        first(churn_probability ORDER BY scored_at, score_id) AS earliest,
        CASE WHEN earliest >= 0.5 THEN 'HIGH' WHEN earliest >= 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS from_level
    FROM normalised_scores
    WHERE churn_probability BETWEEN 0 AND 1
    GROUP BY customer_no, model_name
    HAVING count(DISTINCT scoring_date_key) > 1
) USING (customer_no, model_name)
GROUP BY model_name, from_level, risk_level
