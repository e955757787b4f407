-- The ten riskiest active accounts.
SELECT row_number() OVER (ORDER BY churn_probability DESC, customer_id, account_id) AS position,
       customer_id, account_id, first_name, last_name, churn_probability, churn_top_reason,
       recent_outage_exposure
FROM customer_360
WHERE account_status = 'active' AND risk_band = 'High'
QUALIFY position <= 10
