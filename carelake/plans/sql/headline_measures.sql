-- The twelve measures, overall and by region and segment.
SELECT grouping(region) = 1 AS overall, region, segment, count(is_customer) AS customer_count,
       count(*) FILTER (active) AS active_accounts,
       count(*) FILTER (suspended) AS suspended_accounts,
       sum(revenue::DECIMAL(18, 2))::DOUBLE AS monthly_recurring_revenue,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_billed,
       (sum(amount::DECIMAL(18, 2)) FILTER (NOT paid))::DOUBLE AS open_balance,
       count(*) FILTER (is_first_bill) AS first_bill_count,
       count(DISTINCT customer_id) FILTER (risk_band = 'High') AS high_risk_customers,
       avg(churn_probability) AS avg_churn_probability, avg(uptime_pct) AS avg_uptime_pct,
       avg(csat) AS avg_csat, avg(accepted) AS offer_acceptance_rate
FROM measured_rows
GROUP BY GROUPING SETS ((), (region, segment))
