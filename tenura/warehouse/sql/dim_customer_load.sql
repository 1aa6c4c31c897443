-- Surrogate keys are the loader's choice and are left out.
SELECT
    customer_no AS customer_id,
    m.age,
    tranche_age AS age_group,
    anciennete_client_annees::DECIMAL(10, 2) AS tenure,
    known.tenure_group,
    salaire AS salary,
    if(has_salaire, 'AVAILABLE', 'NOT_AVAILABLE') AS salary_band,
    segment AS customer_segment,
    if(kyc_risque_eleve, 'HIGH_RISK', 'STANDARD') AS kyc_status,
    if(est_resident, 'RESIDENT', 'NON_RESIDENT') AS residence_status,
    situation_familiale AS marital_status,
    type_client AS customer_type,
    score_kyc AS kyc_score,
    if(dossier_complet, 'COMPLETE', 'INCOMPLETE') AS file_status,
    if(revue_en_retard, 'OVERDUE', 'UP_TO_DATE') AS review_status,
    est_tunisien AS is_tunisian,
    est_resident AS is_resident,
    dossier_complet AS completed_file,
    if(known.customer_id IS NULL, 'inserted', 'updated') AS merge_action
FROM modelling_dataset m
LEFT JOIN dwh_customer known ON known.customer_id = customer_no
UNION ALL BY NAME
SELECT * EXCLUDE (customer_key, created_at, updated_at), 'kept' AS merge_action
FROM warehouse_schema_upgrade
WHERE customer_id NOT IN (SELECT customer_no FROM modelling_dataset)
