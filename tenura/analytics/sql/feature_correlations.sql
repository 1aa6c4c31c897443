SELECT
    *,
    CASE
        WHEN feature_a = 'churn' AND feature_b != 'churn' AND correlation IS NOT NULL
        THEN row_number() OVER (
            PARTITION BY feature_a, feature_b = 'churn' ORDER BY correlation DESC NULLS LAST, feature_b
        )
    END::INT AS churn_rank
FROM (
    WITH cells AS (
        SELECT *
        FROM (SELECT customer_no, COLUMNS('^(churn|age|anciennete|salaire|jours|nb_)')::DOUBLE
            FROM modelling_dataset)
            UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE customer_no)))
    )
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        count(a.number + b.number) AS complete_rows,
        nullif(corr(a.number, b.number), 'NaN') AS correlation
    FROM cells a JOIN cells b USING (customer_no)
    GROUP BY ALL
)
