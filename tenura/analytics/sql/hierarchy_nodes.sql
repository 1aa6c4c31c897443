-- Customers and churners under every leading part of the trait hierarchy.
SELECT traits[:depth] AS path, count(*) AS customers, sum(churn)::BIGINT AS churners
FROM (
    SELECT
        churn,
        [coalesce(trait, 'Unknown') FOR trait IN [segment, type_client, tranche_age, score_kyc]] AS traits,
        unnest(range(5)) AS depth
    FROM modelling_dataset
)
GROUP BY path
