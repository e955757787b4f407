-- One row for each record that a headline measure looks at, with what it contributes.
WITH by_account AS (
    SELECT account_id, status = 'active' AS active, status = 'suspended' AS suspended
    FROM dim_account
    UNION ALL BY NAME
    SELECT account_id, if(status = 'active', mrc, NULL) AS revenue FROM fact_subscription
    UNION ALL BY NAME
    SELECT account_id, amount, paid, is_first_bill FROM typed_invoices
    UNION ALL BY NAME
    SELECT account_id, churn_probability, risk_band FROM rule_churn_scores
    UNION ALL BY NAME
    SELECT account_id, uptime_pct FROM typed_readings
    UNION ALL BY NAME
    SELECT account_id, csat FROM responses
    UNION ALL BY NAME
    SELECT account_id, if(status = 'accepted', 1, 0) AS accepted FROM made_offers
), by_customer AS (
    SELECT r.*, customer_id, status, credit_class
    FROM by_account r LEFT JOIN dim_account USING (account_id)
    UNION ALL BY NAME
    SELECT customer_id, true AS is_customer FROM dim_customer
)
SELECT r.*, segment, region, urban_flag
FROM by_customer r
LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_geography USING (geo_id)
