SELECT
    model_name,
    threshold,
    count(*) FILTER (churn_probability >= threshold) AS customers_flagged,
    count(*) FILTER (churn_probability >= threshold AND churn = 1) AS churners_caught,
    coalesce(churners_caught / nullif(customers_flagged, 0), 0) AS precision_score,
    coalesce(churners_caught / nullif(sum(churn), 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM (SELECT *, unnest([0.3, 0.4, 0.5, 0.6])::DOUBLE AS threshold FROM labelled_cases)
GROUP BY model_name, threshold
