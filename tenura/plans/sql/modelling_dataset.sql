SELECT
    customer_no,
    churn,
    round((DATE '2024-12-31' - date_of_birth) / 365.25::DOUBLE, 1) AS age,
    CASE
        WHEN age < 15 THEN NULL WHEN age <= 25 THEN '15-25' WHEN age <= 35 THEN '26-35'
        WHEN age <= 50 THEN '36-50' WHEN age <= 65 THEN '51-65' WHEN age <= 100 THEN '65+'
    END AS tranche_age,
    round((DATE '2024-12-31' - cust_opening_date) / 365.25::DOUBLE, 1) + 0 AS anciennete_client_annees,
    salary AS salaire,
    salary IS NOT NULL AS has_salaire,
    (nationality = 'TN') IS TRUE AS est_tunisien,
    (residence = 'TN') IS TRUE AS est_resident,
    marital_status AS situation_familiale,
    if(nature_client IN ('PPH', 'PM', 'PRO'), nature_client, 'AUTRE') AS type_client,
    partyclass AS segment,
    completed_file AS dossier_complet,
    score_kyc,
    (score_kyc IN ('H1', 'H2', 'H3')) IS TRUE AS kyc_risque_eleve,
    CASE WHEN year(last_review_date) <= 2024 THEN DATE '2024-12-31' - last_review_date END::INT
        AS jours_depuis_revue,
    CASE WHEN year(last_review_date) <= 2024 THEN next__review_date - DATE '2024-12-31' END::INT
        AS jours_avant_prochaine_revue,
    (jours_avant_prochaine_revue < 0) IS TRUE AS revue_en_retard,
    jours_depuis_revue IS NOT NULL AS a_historique_revue,
    nb_comptes
FROM (SELECT customer_no, churn FROM churn_target)
JOIN (SELECT customer_no, count(*) AS nb_comptes FROM held_accounts GROUP BY ALL) USING (customer_no)
JOIN (
    SELECT customer_no, arg_min(COLUMNS(* EXCLUDE (customer_no, line_no)), line_no)
    FROM staging_build
    GROUP BY customer_no
) USING (customer_no)
