-- The alerts that fire, or else an all-clear.
WITH fired(account_id, place, signal, level, detail) AS (
    SELECT account_id, 1, 'unpaid_first_bill', 'warn', NULL
    FROM customer_360 WHERE last_invoice_is_first_bill AND last_invoice_paid IS NOT TRUE
    UNION ALL
    SELECT account_id, 2, 'high_risk', 'bad', churn_top_reason
    FROM customer_360 WHERE risk_band = 'High'
    UNION ALL
    SELECT account_id, 3, 'recent_outage', 'bad', NULL
    FROM customer_360 WHERE recent_outage_exposure
    UNION ALL
    SELECT account_id, 4, 'crosssell', 'info', top_crosssell_product
    FROM customer_360 WHERE top_crosssell_product IS NOT NULL
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY place) AS position,
       coalesce(signal, 'no_flags') AS signal, coalesce(level, 'ok') AS level, detail
FROM customer_360 LEFT JOIN fired USING (account_id)
