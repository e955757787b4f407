-- The arrears of suspended accounts.
SELECT a.account_id, customer_id, count(invoice_id) AS past_due_invoices,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS past_due_balance,
       DATE '2026-06-30' - min(due_date) AS days_overdue, count(invoice_id) = 0 AS can_reconnect
FROM dim_account a
LEFT JOIN typed_invoices i
       ON i.account_id = a.account_id AND NOT paid AND due_date < DATE '2026-06-30'
WHERE status = 'suspended'
GROUP BY ALL
