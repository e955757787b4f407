-- Recurring charges, first-bill fees and adjustments, by comparing each date with each period.
WITH billed AS (
    SELECT * FROM billing_periods WHERE account_id IN (SELECT account_id FROM fact_subscription)
), recurring_lines AS (
    SELECT account_id, period_no, 'recurring' AS category, subscription_id AS source_id,
           coalesce(mrc, 0) AS amount
    FROM billed JOIN typed_subscriptions USING (account_id) WHERE start_date <= period_end
)
SELECT * FROM recurring_lines
UNION ALL
SELECT account_id, 0, 'one-time', 'activation', 35 FROM billed WHERE is_first_bill
UNION ALL
SELECT account_id, 0, 'one-time', 'proration',
       round(0.2 * (coalesce(sum(amount::DECIMAL(18, 2)), 0) + 35), 2)::DOUBLE
FROM billed LEFT JOIN recurring_lines USING (account_id, period_no)
WHERE is_first_bill GROUP BY account_id
UNION ALL
SELECT account_id, period_no, category, invoice_id || '/' || invoice_line_id, coalesce(amount, 0)
FROM billed p JOIN issued_lines l USING (account_id)
WHERE category IN ('usage', 'credit') AND l.period_end BETWEEN p.period_start AND p.period_end
