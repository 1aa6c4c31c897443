SELECT DISTINCT
    model_name,
    churn_probability AS threshold,
    (sum(churn) OVER at_or_above)::BIGINT AS true_positives,
    (sum(1 - churn) OVER at_or_above)::BIGINT AS false_positives,
    sum(churn) OVER at_or_above / nullif(sum(churn) OVER whole, 0) AS recall_score,
    sum(1 - churn) OVER at_or_above / nullif(sum(1 - churn) OVER whole, 0) AS false_positive_rate,
    sum(churn) OVER at_or_above / count(*) OVER at_or_above AS precision_score
FROM labelled_cases
WINDOW whole AS (PARTITION BY model_name),
    at_or_above AS (PARTITION BY model_name ORDER BY churn_probability DESC)
