SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY agreeing_customers DESC, threshold) = 1
    AS chosen
FROM (
    SELECT
        model_name,
        threshold,
        count(*) AS scored_customers,
        count(*) FILTER (flagged = (churn_probability >= threshold)::INT) AS agreeing_customers,
        agreeing_customers / scored_customers AS agreement
    FROM (SELECT *, unnest([0.3, 0.4, 0.5, 0.6])::DOUBLE AS threshold FROM current_scores)
    GROUP BY model_name, threshold
)
