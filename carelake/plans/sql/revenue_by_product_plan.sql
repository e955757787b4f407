-- Active subscriptions by the product and plan found in the catalog.
SELECT p.catalog_id AS product_id, l.catalog_id AS plan_id, p.name AS product_name,
       l.name AS plan_name, count(*) AS subscriptions,
       sum(mrc::DECIMAL(18, 2))::DOUBLE AS monthly_recurring_revenue
FROM fact_subscription s
LEFT JOIN dim_catalog p ON p.catalog_id = s.product_id AND p.kind = 'product'
LEFT JOIN dim_catalog l ON l.catalog_id = s.plan_id AND l.kind = 'plan'
WHERE status = 'active'
GROUP BY ALL
