SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    day(full_date)::INT AS day_number,
    dayname(full_date) AS day_name,
    month(full_date)::INT AS month_number,
    monthname(full_date) AS month_name,
    quarter(full_date)::INT AS quarter_number,
    year(full_date)::INT AS year_number,
    strftime(full_date, '%Y-%m') AS year_month,
    full_date NOT BETWEEN DATE '2020-01-01' AND DATE '2026-02-19' AS newly_added
FROM (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-02-19', INTERVAL 1 DAY))::DATE AS full_date
    UNION
    SELECT unnest(generate_series(first_day, DATE '2028-02-19', INTERVAL 1 DAY))::DATE
    FROM (SELECT coalesce(min(least(*COLUMNS('_date|date_'))), DATE '2000-01-01') AS first_day
        FROM staging_build)
)
