SELECT
    acct_close_date AS close_date,
    count(*) AS closed_accounts,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    median(count(*)) OVER () AS median_daily_closures,
    count(*) > 3000 AS is_campaign,
    count(*) > 10 * median(count(*)) OVER () AS is_unusual
FROM chosen_accounts
WHERE acct_close_date IS NOT NULL
GROUP BY acct_close_date
