-- Every subscription of a known account.
SELECT customer_id, account_id, subscription_id, product_id, plan_id, mrc, s.status
FROM fact_subscription s JOIN dim_account USING (account_id)
