SELECT
    feature AS breakdown,
    feature_value AS group_label,
    customers AS total_customers,
    churners AS churn_customers,
    customers - churners AS non_churn_customers,
    churn_rate_pct,
    coalesce(100 * churn_rate_pct / nullif(max(churn_rate_pct) OVER (PARTITION BY feature), 0), 0)
        AS relative_width_pct,
    row_number() OVER (PARTITION BY feature ORDER BY churn_rate_pct DESC, feature_value)::INT AS rate_rank
FROM (
    SELECT * FROM trait_groups WHERE feature IN ('segment', 'type_client', 'tranche_age', 'score_kyc')
    UNION ALL
    SELECT 'portfolio', 'All', count(*), sum(churn)::BIGINT, 100 * avg(churn)
    FROM modelling_dataset
    HAVING count(*) > 0
)
