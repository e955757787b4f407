-- Mobile and TV recommendations for active internet accounts with nothing past due.
SELECT account_id, recommended_product_id AS product_id, recommended_promotion_id AS promotion_id,
       name AS promotion_name, score,
       if(recommended_product_id = 'PROD_MOB', 10, NULL)::DOUBLE AS monthly_discount,
       if(recommended_product_id = 'PROD_TV', 15, NULL)::DOUBLE AS discount_pct
FROM crosssell_recommendations JOIN dim_account USING (account_id)
LEFT JOIN dim_catalog ON catalog_id = recommended_promotion_id AND kind = 'promotion'
WHERE recommended_product_id IN ('PROD_MOB', 'PROD_TV') AND status = 'active'
  AND account_id IN (SELECT s.account_id FROM fact_subscription s
                     WHERE s.product_id = 'PROD_INT' AND s.status = 'active')
  AND account_id NOT IN (SELECT owner_id FROM glossary_terms WHERE term = 'past due')
