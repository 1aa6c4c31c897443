SELECT
    request_id,
    sent_at,
    CASE
        WHEN absent IS NULL THEN 'bad_body'
        WHEN len(absent) > 0 THEN 'missing_features'
        WHEN list_has_all(
            ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
            json_type(form, ['AGE', 'ANCIENNETE_CLIENT_ANNEES', 'SALAIRE', 'JOURS_AVANT_PROCHAINE_REVUE',
                'NB_COMPTES'])
        ) THEN 'valid'
        ELSE 'bad_value'
    END AS request_status,
    len(absent)::INT AS missing_count,
    if(absent = [], '', array_to_string(list_sort(absent), ',')) AS missing_names
FROM (
    SELECT
        *,
        CASE WHEN len(json_keys(form)) > 0 THEN [
            name FOR name IN [
                'AGE', 'TRANCHE_AGE', 'ANCIENNETE_CLIENT_ANNEES', 'SALAIRE', 'HAS_SALAIRE', 'EST_TUNISIEN',
                'EST_RESIDENT', 'SITUATION_FAMILIALE', 'TYPE_CLIENT', 'SEGMENT', 'DOSSIER_COMPLET',
                    'SCORE_KYC',
                'KYC_RISQUE_ELEVE', 'JOURS_AVANT_PROCHAINE_REVUE', 'REVUE_EN_RETARD', 'A_HISTORIQUE_REVUE',
                'NB_COMPTES'
            ] IF NOT list_contains(json_keys(form), name)
        ] END AS absent
    FROM (SELECT DISTINCT request_id, sent_at, if(json_valid(body), body, NULL) AS form FROM score_requests)
)
