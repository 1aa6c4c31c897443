SELECT
    feature,
    if(regexp_matches(feature, '^(age|anciennete|salaire|jours|nb_)'), 'Numerical', 'Categorical')
        AS feature_kind,
    feature != 'jours_depuis_revue' AS used_by_models,
    count(*) - count(cell) AS missing_values,
    100 * missing_values / count(*) AS missing_pct,
    count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS distinct_values
FROM (SELECT COLUMNS(* EXCLUDE (customer_no, churn))::VARCHAR FROM modelling_dataset)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(*)))
GROUP BY feature
