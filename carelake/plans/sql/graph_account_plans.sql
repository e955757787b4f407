-- The subscriptions of known accounts to plans that are in the catalog.
SELECT account_id, subscription_id, plan_id, status, mrc, name AS plan_name, price AS list_price
FROM customer_products JOIN dim_catalog ON catalog_id = plan_id AND kind = 'plan'
