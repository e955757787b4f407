-- The ten features and the label.
SELECT account_id, customer_id, tenure_months, autopay::BIGINT AS autopay,
       (coalesce(list_position(['A', 'B'], credit_class), 3) - 1)::BIGINT AS credit_risk,
       held AS product_count, total_mrc, unpaid_ct, ifnull(uptime, 100) AS avg_uptime,
       ifnull(latency, 20) AS avg_latency, ifnull(mean_csat, 5) AS avg_csat, cancel_ct, churn_label
FROM account_facts JOIN account_holdings USING (account_id)
