SELECT
    model_name,
    len(list_filter(range(10), lambda tenth: churn_probability >= tenth / 10))::INT AS band_no,
    count(*) AS cases,
    sum(churn)::BIGINT AS churners,
    avg(churn_probability) AS mean_probability,
    avg(churn) AS observed_rate,
    avg((churn_probability - churn) ** 2) AS brier_score
FROM labelled_cases
GROUP BY model_name, band_no
