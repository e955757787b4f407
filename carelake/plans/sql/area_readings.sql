-- Readings with the area of their account's customer.
SELECT geo_id, r.*
FROM typed_readings r JOIN dim_account USING (account_id) JOIN dim_customer USING (customer_id)
WHERE geo_id IS NOT NULL
