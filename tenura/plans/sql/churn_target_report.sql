SELECT
    (SELECT median(closed_accounts) FROM mass_closure_days) AS median_daily_closures,
    (SELECT count(*) FROM mass_closure_days WHERE is_campaign) AS campaign_days,
    (SELECT coalesce(sum(closed_accounts), 0)::BIGINT FROM mass_closure_days WHERE is_campaign)
        AS campaign_accounts,
    (SELECT sum(if(is_campaign, share_pct, 0)) FROM mass_closure_days) AS campaign_share_pct,
    count(*) FILTER (gone) AS already_gone,
    count(*) FILTER (NOT gone) AS eligible,
    count(*) FILTER (NOT gone AND NOT clear) AS ambiguous_dropped,
    count(*) FILTER (clear) AS labelled,
    count(*) FILTER (clear AND churn = 1) AS labelled_churners,
    coalesce(sum(undated) FILTER (clear), 0)::BIGINT AS accounts_without_opening,
    count(*) FILTER (clear AND NOT holder) AS non_holders,
    count(*) FILTER (clear AND NOT holder AND churn = 1) AS non_holder_churners,
    count(*) FILTER (clear AND holder) AS final_customers,
    count(*) FILTER (clear AND holder AND churn = 1) AS final_churners,
    100 * final_churners / nullif(final_customers, 0) AS churn_rate_pct,
    (churn_rate_pct BETWEEN 2 AND 20) IS TRUE AS rate_plausible
FROM (SELECT *, NOT gone AND NOT (touche_par_campagne AND churn = 0) AS clear FROM account_histories)
