-- One invoice per period of an account with subscriptions.
SELECT printf('%s-%03d', account_id, period_no) AS invoice_id, account_id, period_no, period_start,
       period_end, period_end + 20 AS due_date, is_first_bill, count(category) AS line_count,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS amount
FROM billing_periods LEFT JOIN billing_lines USING (account_id, period_no)
WHERE account_id IN (SELECT account_id FROM fact_subscription)
GROUP BY ALL
