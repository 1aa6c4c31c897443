SELECT
    make_date(year::INT, 12, 31) AS reference_date,
    months AS horizon_months,
    count(*) FILTER (kept) AS customers,
    count(*) FILTER (kept AND lost) AS churners,
    count(*) FILTER (kept AND lost AND touche_par_campagne) AS campaign_churners,
    100 * churners / nullif(customers, 0) AS churn_rate_pct,
    (churn_rate_pct BETWEEN 2 AND 20) IS TRUE AS rate_plausible
FROM (
    SELECT
        *,
        (year(date_derniere_cloture) = year + 1 AND month(date_derniere_cloture) <= months) IS TRUE AS lost,
        (year(date_derniere_cloture) <= year) IS NOT TRUE
            AND (undated > 0 OR year(date_premiere_ouverture) <= year)
            AND (lost OR NOT touche_par_campagne) AS kept
    FROM (
        SELECT *, unnest([6, 12]) AS months
        FROM (SELECT *, unnest(range(2020, 2025)) AS year FROM account_histories)
    )
)
GROUP BY year, months
