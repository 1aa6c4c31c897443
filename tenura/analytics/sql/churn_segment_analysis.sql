SELECT
    dimension,
    group_label,
    count(*) AS total_customers,
    sum(churn)::BIGINT AS churn_customers,
    100 * sum(churn) / count(*) AS churn_rate_pct,
    row_number() OVER (
        PARTITION BY dimension
        ORDER BY
            min(CASE dimension
                WHEN 'tranche_age' THEN age
                WHEN 'tenure_group' THEN anciennete_client_annees
                WHEN 'account_group' THEN nb_comptes
            END),
            sum(churn) / count(*) DESC,
            group_label
    )::INT AS sort_order
FROM (
    UNPIVOT (
        SELECT
            churn, age, anciennete_client_annees, nb_comptes, tranche_age,
            coalesce(COLUMNS('type_client|segment|score_kyc|revue_en_retard|has_salaire')::VARCHAR,
                'UNKNOWN'),
            CASE
                WHEN anciennete_client_annees > 20 THEN '20+ Years'
                WHEN anciennete_client_annees > 10 THEN '10-20 Years'
                WHEN anciennete_client_annees > 5 THEN '5-10 Years'
                WHEN anciennete_client_annees > 2 THEN '2-5 Years'
                WHEN anciennete_client_annees >= 0 THEN '0-2 Years'
            END AS tenure_group,
            CASE
                WHEN nb_comptes > 5 THEN 'More Than 5' WHEN nb_comptes > 3 THEN '4-5 Accounts'
                WHEN nb_comptes > 1 THEN '2-3 Accounts' ELSE '1 Account'
            END AS account_group
        FROM modelling_dataset
    )
    ON COLUMNS(* EXCLUDE (churn, age, anciennete_client_annees, nb_comptes))
    INTO NAME dimension VALUE group_label
)
GROUP BY dimension, group_label
