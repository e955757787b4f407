-- The labels of each customer's active subscriptions.
SELECT customer_id,
       list_sort(list(DISTINCT CASE category WHEN 'mobile' THEN 'Mobile' WHEN 'voice' THEN 'Voice'
                                             WHEN 'tv' THEN 'TV' ELSE 'Internet' END)) AS services
FROM customer_products p
LEFT JOIN dim_catalog ON catalog_id = p.product_id AND kind = 'product'
WHERE status = 'active'
GROUP BY ALL
