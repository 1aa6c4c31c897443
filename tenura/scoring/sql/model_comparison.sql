SELECT *, row_number() OVER (ORDER BY recall_score DESC, roc_auc DESC NULLS LAST, model_name)::INT
    AS model_rank
FROM (
    SELECT
        model_name,
        count(*) AS cases,
        sum(churn)::BIGINT AS churners,
        avg(churn) AS base_rate,
        avg((churn = predicted_churn)::INT) AS accuracy,
        coalesce(avg(churn) FILTER (predicted_churn = 1), 0) AS precision_score,
        coalesce(avg(predicted_churn) FILTER (churn = 1), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        (sum(churn * mean_rank) - churners * (churners + 1) / 2) / nullif(churners * (cases - churners), 0)
            AS roc_auc,
        avg(precision_here) FILTER (churn = 1) AS pr_auc
    FROM (
        SELECT
            *,
            (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
            avg(churn) OVER (PARTITION BY model_name ORDER BY churn_probability DESC) AS precision_here
        FROM labelled_cases
        WINDOW upward AS (PARTITION BY model_name ORDER BY churn_probability)
    )
    GROUP BY model_name
)
