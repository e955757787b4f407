-- Each billed line with its wording, its invoice and its customer.
WITH kinds(kind, place, wording) AS (
    VALUES ('recurring', 1, 'monthly service'), ('activation', 2, 'One-time activation fee'),
           ('proration', 3, 'Partial month proration'), ('usage', 4, 'Data usage overage'),
           ('credit', 5, 'Goodwill/service credit')
)
SELECT l.account_id, l.period_no,
       row_number() OVER (PARTITION BY i.invoice_id ORDER BY place, source_id) AS line_no,
       a.customer_id, i.invoice_id, i.due_date, i.amount AS invoice_amount,
       i.invoice_id || '/' || category || '/' || source_id AS invoice_line_id,
       concat(s.product_id || ' ', wording) AS description, l.amount
FROM billing_lines l
JOIN billing_run i ON (i.account_id, i.period_no) = (l.account_id, l.period_no)
JOIN dim_account a ON a.account_id = l.account_id
JOIN kinds ON kind = if(category = 'one-time', source_id, category)
LEFT JOIN fact_subscription s ON s.subscription_id = if(category = 'recurring', source_id, NULL)
