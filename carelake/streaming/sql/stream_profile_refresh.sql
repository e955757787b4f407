-- The billing status of each account whose customer exists.
SELECT account_id, customer_id, s.* EXCLUDE (account_id)
FROM dim_account JOIN dim_customer USING (customer_id)
JOIN account_billing_status s USING (account_id)
