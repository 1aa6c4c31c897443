-- The current scores of customers whose outcome is known.
SELECT model_name, churn_probability, predicted_churn, churn
FROM current_scores
JOIN churn_target USING (customer_no)
