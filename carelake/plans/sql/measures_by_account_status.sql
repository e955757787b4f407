-- Urban accounts by status and credit class; the two counts ignore the status.
SELECT status, credit_class,
       (sum(count(*) FILTER (active)) OVER same_class)::BIGINT AS active_accounts,
       (sum(count(*) FILTER (suspended)) OVER same_class)::BIGINT AS suspended_accounts,
       sum(revenue::DECIMAL(18, 2))::DOUBLE AS monthly_recurring_revenue,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_billed,
       (sum(amount::DECIMAL(18, 2)) FILTER (NOT paid))::DOUBLE AS open_balance,
       count(*) FILTER (is_first_bill) AS first_bill_count, avg(csat) AS avg_csat
FROM measured_rows
WHERE urban_flag AND account_id IS NOT NULL
GROUP BY status, credit_class
WINDOW same_class AS (PARTITION BY credit_class)
