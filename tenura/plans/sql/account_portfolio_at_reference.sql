SELECT
    customer_no,
    count(*) AS nb_comptes,
    count(*) FILTER (acct_close_date IS NULL OR year(acct_close_date) > 2024) AS nb_ouverts_a_t,
    count(DISTINCT account_category) AS nb_categories_compte,
    count(DISTINCT currency) AS nb_devises,
    count(DISTINCT branch) AS nb_agences,
    nb_devises > 1 AS multi_devise,
    sum(acct_balance) AS solde_total,
    avg(acct_balance) AS solde_moyen,
    min(acct_balance) AS solde_min,
    max(acct_balance) AS solde_max,
    count(acct_balance) > 0 AS has_solde,
    bool_or((acct_balance < 0) IS TRUE) AS solde_negatif,
    (DATE '2024-12-31' - min(acct_opening_date))::INT AS anciennete_compte_jours,
    first(branch ORDER BY in_branch DESC, branch) AS agence_principale,
    first(lib_zone ORDER BY in_zone DESC, lib_zone) AS zone
FROM (
    SELECT
        *,
        count(branch) OVER (PARTITION BY customer_no, branch) AS in_branch,
        count(lib_zone) OVER (PARTITION BY customer_no, lib_zone) AS in_zone
    FROM held_accounts
)
GROUP BY customer_no
