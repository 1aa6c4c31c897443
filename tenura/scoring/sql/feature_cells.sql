-- One row per model feature of each customer and of each valid form, both taken as JSON objects.
SELECT
    is_customer,
    feature,
    feature IN ('age', 'anciennete_client_annees', 'salaire', 'jours_avant_prochaine_revue', 'nb_comptes')
        AS is_number,
    json_type(form, if(is_customer, feature, upper(feature))) AS kind,
    json_extract_string(form, if(is_customer, feature, upper(feature))) AS cell
FROM (
    SELECT
        *,
        unnest([
            'age', 'tranche_age', 'anciennete_client_annees', 'salaire', 'has_salaire', 'est_tunisien',
            'est_resident', 'situation_familiale', 'type_client', 'segment', 'dossier_complet', 'score_kyc',
            'kyc_risque_eleve', 'jours_avant_prochaine_revue', 'revue_en_retard', 'a_historique_revue',
            'nb_comptes'
        ]) AS feature
    FROM (
        SELECT true AS is_customer, to_json(customer)::VARCHAR AS form FROM modelling_dataset AS customer
        UNION ALL
        SELECT false, any_value(body)
        FROM score_requests JOIN request_validation USING (request_id)
        WHERE request_status = 'valid'
        GROUP BY request_id
    )
)
