SELECT
    customer_no,
    count(DISTINCT product) AS nb_produits,
    count(DISTINCT product_line) AS nb_lignes_produit,
    bool_or((product_line = 'LENDING') IS TRUE) AS has_credit,
    bool_or((product_line = 'DEPOSITS') IS TRUE) AS has_depot,
    bool_or((product_line = 'ACCOUNTS') IS TRUE) AS has_compte_courant,
    bool_or((product_line = 'SAFE.DEPOSIT.BOX') IS TRUE) AS has_coffre
FROM churn_target
LEFT JOIN (
    SELECT customer_no, product, product_line
    FROM staging_build
    WHERE account_no IN (SELECT account_no FROM held_accounts) AND (year(startdate) > 2024) IS NOT TRUE
) USING (customer_no)
GROUP BY customer_no
