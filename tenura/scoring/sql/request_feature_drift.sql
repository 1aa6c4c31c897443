SELECT
    feature,
    sum(customers)::BIGINT AS customers,
    sum(requests)::BIGINT AS requests,
    sum(if(bucket IS NULL, customers, 0))::BIGINT AS null_customers,
    sum(if(bucket IS NULL, requests, 0))::BIGINT AS null_requests,
    sum(if(bucket = 'unseen', requests, 0))::BIGINT AS unseen_requests,
    if(sum(customers) > 0 AND sum(requests) > 0, sum((r - c) * ln(r / c)), NULL) AS stability_index
FROM (
    SELECT
        *,
        greatest(customers / nullif(sum(customers) OVER (PARTITION BY feature), 0), 0.0001) AS c,
        greatest(requests / nullif(sum(requests) OVER (PARTITION BY feature), 0), 0.0001) AS r
    FROM feature_buckets
)
GROUP BY feature
