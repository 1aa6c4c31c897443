SELECT
    *,
    100 * ((SELECT sum(churn) FROM modelling_dataset) - churners)
        / nullif((SELECT count(*) FROM modelling_dataset) - customers, 0) AS other_rate_pct,
    churn_rate_pct / (SELECT nullif(100 * avg(churn), 0) FROM modelling_dataset) AS lift,
    CASE
        WHEN customers > 1000
        THEN row_number() OVER (ORDER BY customers <= 1000, churn_rate_pct DESC, feature, feature_value)
    END::INT AS influence_rank
FROM trait_groups
