-- The slowest faster plan for each active internet subscription.
SELECT subscription_id, account_id, s.plan_id, faster.plan_id AS next_plan_id,
       round(faster.price - held.price, 2) AS extra_price,
       (SELECT coalesce(sum(gb_used), 0)::DOUBLE FROM typed_readings r
        WHERE r.account_id = s.account_id) AS account_gb
FROM fact_subscription s
JOIN dim_account a USING (account_id) JOIN dim_customer c USING (customer_id)
JOIN dim_catalog held ON held.catalog_id = s.plan_id AND held.kind = 'plan'
JOIN plan_availability faster ON faster.geo_id = c.geo_id AND faster.speed_mbps > held.speed_mbps
WHERE s.product_id = 'PROD_INT' AND s.status = 'active' AND a.status = 'active'
QUALIFY row_number() OVER (PARTITION BY subscription_id
                           ORDER BY faster.speed_mbps, faster.plan_id) = 1
