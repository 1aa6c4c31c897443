SELECT
    model_name, banding, band, band_order,
    count(*) FILTER (inside) AS customers,
    100 * customers / count(*) AS share_pct,
    avg(churn_probability) FILTER (inside) AS avg_probability
FROM (
    SELECT
        *,
        if(slot < 3, 'risk_level', 'risk_tier') AS banding,
        if(slot < 3, slot + 1, slot - 2)::INT AS band_order,
        ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][band_order] AS band,
        band = if(slot < 3, risk_level, risk_tier) AS inside
    FROM (SELECT *, unnest(range(7)) AS slot FROM current_scores)
)
GROUP BY model_name, banding, band, band_order
