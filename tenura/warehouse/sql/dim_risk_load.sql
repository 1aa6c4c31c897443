-- Surrogate keys are the loader's choice and are left out.
SELECT
    levels.*,
    min(churn_probability) AS min_probability,
    max(churn_probability) AS max_probability,
    median(churn_probability) AS median_probability
FROM (
    VALUES
        ('HIGH', 1, 0.5::DOUBLE, 1::DOUBLE, 'Priority retention intervention'),
        ('MEDIUM', 2, 0.3, 0.5, 'Targeted retention monitoring'),
        ('LOW', 3, 0, 0.3, 'Standard portfolio monitoring')
) levels(risk_level, risk_priority, declared_min, declared_max, recommended_action)
LEFT JOIN current_scores s ON s.risk_level = levels.risk_level AND model_name = 'boosted_trees'
GROUP BY ALL
