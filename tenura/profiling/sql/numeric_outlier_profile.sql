SELECT *, 100 * outliers / nullif(value_count, 0) AS outlier_pct
FROM (
    SELECT
        *,
        (
            SELECT count(*) FROM export_cells c
            WHERE c.column_name = described.column_name AND number NOT BETWEEN lower_fence AND upper_fence
        ) AS outliers
    FROM (
        SELECT
            column_name,
            count(number) AS value_count,
            avg(number) AS mean_value,
            stddev_samp(number) AS std_value,
            min(number) AS min_value,
            quantile_cont(number, 0.25) AS q1,
            quantile_cont(number, 0.5) AS median_value,
            quantile_cont(number, 0.75) AS q3,
            max(number) AS max_value,
            q1 - 1.5 * (q3 - q1) AS lower_fence,
            q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM export_cells
        WHERE column_name IN ('salary', 'acct_balance', 'amount')
        GROUP BY column_name
    ) described
)
