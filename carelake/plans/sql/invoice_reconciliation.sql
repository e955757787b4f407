-- Invoices that differ from the sum of their lines.
SELECT invoice_id, i.account_id, i.amount, count(invoice_line_id) AS line_count,
       coalesce(sum(l.amount::DECIMAL(18, 2)), 0)::DOUBLE AS line_total,
       round(i.amount - line_total, 2) AS difference
FROM typed_invoices i LEFT JOIN issued_lines l USING (invoice_id)
GROUP BY invoice_id, i.account_id, i.amount
HAVING difference IS NULL OR difference <> 0
