-- The size of the profile and of each journey's audience.
SELECT count(*) AS profile_rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (last_invoice_is_first_bill AND NOT last_invoice_paid) AS unpaid_first_bills,
       count(*) FILTER (risk_band = 'High' AND account_status = 'active') AS high_risk_active,
       count(*) FILTER (recent_outage_exposure) AS outage_exposed,
       count(top_crosssell_product) AS crosssell_leads,
       (SELECT count(*) FROM dim_account) - count(*) AS accounts_left_out
FROM customer_360
