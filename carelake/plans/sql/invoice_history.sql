-- The twelve newest invoices of each account.
SELECT account_id,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY period_end DESC NULLS LAST, invoice_id DESC) AS position,
       invoice_id, period_start, period_end, due_date, amount, paid, paid_date, is_first_bill
FROM typed_invoices
QUALIFY position <= 12
