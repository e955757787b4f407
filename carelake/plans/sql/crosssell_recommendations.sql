-- The first pitch whose product the account has never held.
WITH pitches(priority, product, promotion, rationale) AS (
    VALUES (1, 'PROD_MOB', 'PROMO_XSELL_1', 'Internet customer without mobile'),
           (2, 'PROD_TV', 'PROMO_XSELL_2', 'Eligible for TV + internet bundle'),
           (3, 'PROD_VOICE', NULL, 'Add home phone to bundle')
), gaps AS (
    SELECT account_id, product FROM fact_subscription, pitches
    EXCEPT
    SELECT account_id, product_id FROM fact_subscription
)
SELECT account_id, product AS recommended_product_id, promotion AS recommended_promotion_id,
       (80 + least(tenure_months, 60)) / 200 AS score, rationale, DATE '2026-06-30' AS scored_date
FROM gaps JOIN pitches USING (product)
JOIN dim_account USING (account_id) JOIN dim_customer USING (customer_id)
WHERE status <> 'cancelled'
QUALIFY priority = min(priority) OVER (PARTITION BY account_id)
