-- List price against the agreed charge.
SELECT subscription_id, account_id,
       round(p.price + if(device_id IS NULL, 0, d.price), 2) AS list_mrc,
       round(mrc - list_mrc, 2) AS mrc_gap,
       status IS DISTINCT FROM if(end_date IS NULL, 'active', 'cancelled') AS status_conflict
FROM typed_subscriptions
LEFT JOIN dim_catalog p ON p.catalog_id = plan_id AND p.kind = 'plan'
LEFT JOIN dim_catalog d ON d.catalog_id = device_id AND d.kind = 'device'
