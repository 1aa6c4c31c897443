-- Customers and forms per feature and bucket: a decile band, a known category, 'unseen' or null.
SELECT
    feature,
    bucket,
    count(*) FILTER (is_customer) AS customers,
    count(*) FILTER (NOT is_customer) AS requests
FROM (
    SELECT
        feature,
        is_customer,
        CASE
            WHEN cell IS NULL THEN NULL
            WHEN is_number THEN len([e FOR e IN coalesce(edges, []) IF e < try_cast(cell AS DOUBLE)])::VARCHAR
            WHEN bool_or(is_customer) OVER (PARTITION BY feature, kind, cell) THEN 'known ' || cell
            ELSE 'unseen'
        END AS bucket
    FROM feature_cells
    LEFT JOIN (
        SELECT feature, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (
            SELECT feature, list_sort(list(try_cast(cell AS DOUBLE))) AS ascending
            FROM feature_cells
            WHERE is_customer AND is_number AND cell IS NOT NULL
            GROUP BY feature
        )
    ) USING (feature)
)
GROUP BY ALL
