-- Customers and churners per value of each categorical feature.
SELECT
    feature,
    feature_value,
    count(*) AS customers,
    sum(churn)::BIGINT AS churners,
    100 * churners / customers AS churn_rate_pct
FROM (
    UNPIVOT (
        SELECT
            churn,
            coalesce(COLUMNS(* EXCLUDE (
                customer_no, churn, age, anciennete_client_annees, salaire, jours_depuis_revue,
                jours_avant_prochaine_revue, nb_comptes
            ))::VARCHAR, 'Unknown')
        FROM modelling_dataset
    )
    ON COLUMNS(* EXCLUDE churn) INTO NAME feature VALUE feature_value
)
GROUP BY feature, feature_value
