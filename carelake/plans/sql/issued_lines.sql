-- One row per line of an issued invoice.
SELECT invoice_id, account_id, period_end, is_first_bill, unnest(invoice_lines, recursive := true)
FROM typed_invoices
