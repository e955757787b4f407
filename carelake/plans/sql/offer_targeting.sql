-- Each account with the promotions of its pool.
WITH pools AS (
    SELECT account_id,
           CASE WHEN open_date >= DATE '2026-05-16' THEN 'acquisition'
                WHEN account_id IN (SELECT account_id FROM fact_subscription
                                    WHERE product_id = 'PROD_MOB') THEN 'retention'
                ELSE 'crosssell' END AS pool
    FROM typed_accounts
)
SELECT account_id, pool, catalog_id AS promotion_id, name AS promotion_name
FROM pools JOIN dim_catalog ON kind = 'promotion' AND category = pool
