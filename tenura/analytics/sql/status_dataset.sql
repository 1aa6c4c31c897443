-- The extraction-day features with the status label.
SELECT *
FROM customer_snapshot_features
JOIN (SELECT customer_no, target_churn FROM status_churn_target) USING (customer_no)
