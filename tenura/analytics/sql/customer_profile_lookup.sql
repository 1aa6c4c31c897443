SELECT
    customer_id AS customer_no,
    churn IS NOT NULL AS found,
    m.* EXCLUDE (customer_no, churn, jours_depuis_revue),
    CASE
        WHEN jours_avant_prochaine_revue > 0 THEN 'Review due in ' || jours_avant_prochaine_revue || ' days'
        WHEN jours_avant_prochaine_revue = 0 THEN 'Review due today'
        WHEN jours_avant_prochaine_revue < 0 THEN 'Overdue by ' || abs(jours_avant_prochaine_revue) || ' days'
        WHEN found THEN 'Not available'
    END AS review_text,
    CASE situation_familiale
        WHEN 'M' THEN 'Married' WHEN 'C' THEN 'Single' WHEN 'D' THEN 'Divorced' WHEN 'S' THEN 'Separated'
        ELSE coalesce(situation_familiale, if(found, 'Not available', NULL))
    END AS marital_text,
    CASE dossier_complet WHEN true THEN 'Yes' WHEN false THEN 'No' END AS file_text
FROM (SELECT DISTINCT customer_id FROM typed_customer_feed WHERE customer_id IS NOT NULL)
LEFT JOIN modelling_dataset m ON m.customer_no = customer_id
