-- Each customer's accounts rolled up, with what the labelling rules ask of them.
SELECT
    customer_no,
    count(*) AS nb_comptes,
    max(acct_close_date) AS date_derniere_cloture,
    min(acct_opening_date) AS date_premiere_ouverture,
    arg_min(nature_client, account_no) AS nature_client,
    arg_min(partyclass, account_no) AS partyclass,
    bool_or(is_campaign IS TRUE) AS touche_par_campagne,
    ((date_derniere_cloture BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') IS TRUE)::INT AS churn,
    (DATE '2024-12-31' - date_premiere_ouverture)::INT AS anciennete_jours,
    bool_or(acct_opening_date IS NULL) AS flag_date_ouverture_manquante,
    count(*) FILTER (acct_opening_date IS NULL) AS undated,
    (date_derniere_cloture <= DATE '2024-12-31') IS TRUE AS gone,
    bool_or((acct_opening_date > DATE '2024-12-31') IS NOT TRUE) AS holder
FROM chosen_accounts
LEFT JOIN mass_closure_days ON close_date = acct_close_date
WHERE customer_no IS NOT NULL
GROUP BY customer_no
