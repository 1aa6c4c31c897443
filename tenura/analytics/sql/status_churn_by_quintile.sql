WITH amounts AS (
    UNPIVOT (SELECT target_churn, total_balance, salary FROM status_dataset)
    ON total_balance, salary INTO NAME measure VALUE amount
),
quintiles AS (
    SELECT measure, list_sort(list_distinct([
        ascending[fifths // 5 + 1] + (fifths % 5) / 5 * (ascending[(fifths + 4) // 5 + 1] - ascending[fifths // 5 + 1])
        FOR fifths IN [step * (len(ascending) - 1) FOR step IN range(6)]
    ])) AS edges
    FROM (SELECT measure, list(amount ORDER BY amount) AS ascending FROM amounts GROUP BY measure)
)
SELECT
    measure,
    band_no,
    edges[band_no] AS lower_edge,
    coalesce(edges[band_no + 1], edges[band_no]) AS upper_edge,
    count(*) AS total_customers,
    sum(target_churn)::BIGINT AS churn_customers,
    100 * avg(target_churn) AS churn_rate_pct
FROM (
    SELECT *, greatest(1, len(list_filter(edges, lambda edge: edge < amount)))::INT AS band_no
    FROM amounts JOIN quintiles USING (measure)
)
GROUP BY measure, band_no, edges
