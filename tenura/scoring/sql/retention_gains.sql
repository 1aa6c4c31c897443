SELECT
    model_name,
    called_pct,
    sum(tie_rate * least(1, greatest(0, cases * called_pct / 100 - place + 1))) AS churners_caught,
    100 * churners_caught / nullif(sum(churn), 0) AS caught_pct,
    caught_pct / called_pct AS lift
FROM (
    SELECT *, unnest(range(10, 101, 10))::INT AS called_pct
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY model_name ORDER BY churn_probability DESC) AS place,
            avg(churn) OVER (PARTITION BY model_name, churn_probability) AS tie_rate,
            count(*) OVER (PARTITION BY model_name) AS cases
        FROM labelled_cases
    )
)
GROUP BY model_name, called_pct
