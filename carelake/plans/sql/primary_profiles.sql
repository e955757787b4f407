-- The profile of each customer's lowest account.
SELECT * FROM customer_360 QUALIFY account_id = min(account_id) OVER (PARTITION BY customer_id)
