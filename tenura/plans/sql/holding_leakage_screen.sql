SELECT
    feature,
    count(*) FILTER (blank) AS blank_customers,
    100 * avg(blank::INT) FILTER (churn = 1) AS churner_blank_pct,
    100 * avg(blank::INT) FILTER (churn = 0) AS other_blank_pct,
    churner_blank_pct - other_blank_pct AS gap_points
FROM (
    UNPIVOT (
        SELECT
            churn,
            COLUMNS(['solde_total', 'anciennete_compte_jours', 'agence_principale', 'zone']) IS NULL,
            COLUMNS(['nb_categories_compte', 'nb_devises', 'nb_produits', 'nb_lignes_produit']) = 0
        FROM (SELECT customer_no, churn FROM churn_target)
        JOIN account_portfolio_at_reference USING (customer_no)
        JOIN product_holding_at_reference USING (customer_no)
    )
    ON COLUMNS(* EXCLUDE churn) INTO NAME feature VALUE blank
)
GROUP BY feature
