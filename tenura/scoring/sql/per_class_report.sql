WITH classes AS (
    SELECT
        model_name,
        ['non_churn', 'churn'][class + 1] AS report_line,
        count(*) FILTER (churn = class) AS support,
        count(*) FILTER (churn = class AND decision = 0) AS predicted_non_churn,
        count(*) FILTER (churn = class AND decision = 1) AS predicted_churn,
        coalesce(avg((churn = class)::INT) FILTER (decision = class), 0) AS precision_score,
        coalesce(avg((decision = class)::INT) FILTER (churn = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score
    FROM (SELECT model_name, churn, predicted_churn AS decision, unnest([0, 1]) AS class FROM labelled_cases)
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', sum(COLUMNS('support|predicted'))::BIGINT, avg(COLUMNS('_score'))
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(COLUMNS('support|predicted'))::BIGINT,
    sum(support * COLUMNS('_score')) / sum(support)
FROM classes GROUP BY model_name
