-- The scorecard, in whole points.
WITH scored AS (
    SELECT *, 10 + if(status = 'suspended', 25, 0) + least(10 * unpaid_ct, 30)
              + if(degraded, 20, 0) + if(mean_csat <= 2.5, 20, 0) + if(cancel_ct > 0, 25, 0)
              + if(tenure_months < 6, 10, 0) - if(tenure_months > 48, 5, 0) + if(autopay, 0, 5)
              AS points
    FROM account_facts
)
SELECT customer_id, account_id, least(greatest(points, 1), 98) / 100 AS churn_probability,
       if(points >= 55, 'High', if(points >= 30, 'Medium', 'Low')) AS risk_band,
       CASE WHEN status = 'suspended' THEN 'account suspended'
            WHEN unpaid_ct > 0 THEN 'unpaid invoices'
            WHEN degraded THEN 'degraded service'
            WHEN mean_csat <= 2.5 THEN 'low satisfaction'
            WHEN cancel_ct > 0 THEN 'cancellation intent'
            WHEN tenure_months < 6 THEN 'new/short tenure'
            ELSE 'stable account' END AS top_reason,
       DATE '2026-06-30' AS scored_date
FROM scored
