-- Each contact with its journey, and that journey's facts from the reports that define them.
WITH requests AS (
    SELECT contact_id AS request_id, journey, account_id,
           if(journey = 'Billing', account_id, NULL) AS billed,
           if(journey = 'CrossSell', account_id, NULL) AS pitched,
           if(journey = 'ServiceRetention', account_id, NULL) AS troubled
    FROM message_routing LEFT JOIN primary_profiles USING (customer_id)
), bills AS (
    SELECT *, (SELECT coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE FROM issued_lines
               WHERE invoice_id = last_invoice_id AND category = 'one-time') AS one_time_amount
    FROM account_billing_status
), pitches AS (
    SELECT account_id, top_crosssell_product_name AS product_name,
           if(top_crosssell_promo IS NULL, [], [top_crosssell_promo]) AS promoted
    FROM customer_360 JOIN profile_cards USING (account_id)
), last_outages AS (
    SELECT * FROM typed_outages WHERE start_time::DATE BETWEEN '2026-06-16' AND '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY start_time DESC, outage_id DESC) = 1
), troubles AS (
    SELECT account_id, outage_id, root_cause, avg_uptime, open_work_orders, risk_band,
           (SELECT coalesce(list_sort(list(promotion_id)), []) FROM retention_offers r
            WHERE r.account_id = p.account_id) AS earned
    FROM customer_360 p JOIN dim_customer USING (customer_id)
    LEFT JOIN last_outages USING (geo_id) LEFT JOIN service_quality USING (account_id)
)
SELECT request_id, journey, requests.account_id, last_invoice_id, last_invoice_amount,
       last_invoice_due, open_balance, one_time_amount, product_name,
       coalesce(promoted, earned) AS promotion_ids, outage_id, root_cause, avg_uptime,
       open_work_orders, risk_band
FROM requests
LEFT JOIN bills ON bills.account_id = billed
LEFT JOIN pitches ON pitches.account_id = pitched
LEFT JOIN troubles ON troubles.account_id = troubled
