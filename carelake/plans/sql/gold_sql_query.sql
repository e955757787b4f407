-- What was billed in 2026 to customers with O' in their last name.
SELECT account_id, last_name, count(*) AS invoices, sum(amount::DECIMAL(18, 2))::DOUBLE AS billed
FROM typed_invoices JOIN dim_account USING (account_id) JOIN dim_customer USING (customer_id)
WHERE contains(last_name, 'O''') AND period_end >= DATE '2026-01-01'
GROUP BY ALL
