-- First-bill charges, largest first.
SELECT account_id,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY amount DESC NULLS LAST, invoice_id, invoice_line_id) AS position,
       invoice_id, invoice_line_id, description, category, amount
FROM issued_lines WHERE is_first_bill
