-- One row per offer earned.
WITH kept AS (
    SELECT * FROM customer_360 WHERE account_status IS DISTINCT FROM 'cancelled'
), earned(account_id, customer_id, promotion_id, cause, offer_value) AS (
    SELECT account_id, customer_id, 'PROMO_SVC_1', 'outage', 15
    FROM kept WHERE recent_outage_exposure
    UNION ALL
    SELECT account_id, customer_id, 'PROMO_RET_1', 'high_risk', 30
    FROM kept WHERE risk_band = 'High'
    UNION ALL
    SELECT account_id, customer_id, 'PROMO_RET_2', 'cancel_intent', round(1.2 * total_mrc, 2)
    FROM kept
    WHERE customer_id IN (SELECT customer_id FROM fact_contact WHERE reason = 'cancel_request')
)
SELECT account_id, customer_id, promotion_id, name AS promotion_name, cause, offer_value
FROM earned LEFT JOIN dim_catalog ON catalog_id = promotion_id AND kind = 'promotion'
