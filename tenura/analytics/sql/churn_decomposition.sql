SELECT
    len(node.path)::INT AS depth,
    coalesce(node.path[1], 'All') AS segment,
    coalesce(node.path[2], 'All') AS type_client,
    coalesce(node.path[3], 'All') AS tranche_age,
    coalesce(node.path[4], 'All') AS score_kyc,
    node.customers,
    node.churners,
    100 * node.churners / node.customers AS churn_rate_pct,
    100 * node.churners / nullif(parent.churners, 0) AS parent_share_pct,
    churn_rate_pct / (SELECT nullif(100 * avg(churn), 0) FROM modelling_dataset) AS lift
FROM hierarchy_nodes node
LEFT JOIN hierarchy_nodes parent ON len(node.path) > 0 AND parent.path = array_pop_back(node.path)
