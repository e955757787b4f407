-- Each account's latest invoice and unpaid balance.
WITH unpaid AS (
    SELECT account_id, count(*) AS invoices, sum(amount::DECIMAL(18, 2)) AS balance
    FROM typed_invoices WHERE NOT paid GROUP BY ALL
)
SELECT account_id, invoice_id AS last_invoice_id, amount AS last_invoice_amount,
       due_date AS last_invoice_due, paid AS last_invoice_paid,
       is_first_bill AS last_invoice_is_first_bill,
       coalesce(invoices, 0) AS unpaid_ct, coalesce(balance, 0)::DOUBLE AS open_balance
FROM dim_account
LEFT JOIN (SELECT * FROM invoice_history WHERE position = 1) USING (account_id)
LEFT JOIN unpaid USING (account_id)
