-- All active high-risk accounts with a recent outage, riskiest first.
SELECT row_number() OVER (ORDER BY churn_probability DESC, customer_id, account_id) AS position,
       customer_id, account_id, first_name, last_name, churn_probability, churn_top_reason
FROM customer_360
WHERE account_status = 'active' AND risk_band = 'High' AND recent_outage_exposure
