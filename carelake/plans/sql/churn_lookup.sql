-- The score of each customer's lowest account.
SELECT * FROM rule_churn_scores
QUALIFY account_id = min(account_id) OVER (PARTITION BY customer_id)
