-- The campaign list for mobile.
SELECT row_number() OVER (ORDER BY score DESC, account_id) AS position, account_id, score, rationale
FROM crosssell_recommendations WHERE recommended_product_id = 'PROD_MOB'
