-- The members of the five terms.
SELECT 'first bill' AS term, invoice_id AS member_id, account_id AS owner_id
FROM typed_invoices WHERE is_first_bill
UNION ALL
SELECT 'past due', invoice_id, account_id
FROM typed_invoices WHERE NOT paid AND due_date < DATE '2026-06-30'
UNION ALL
SELECT 'new customer', account_id, customer_id
FROM typed_accounts WHERE open_date >= DATE '2026-05-16'
UNION ALL
SELECT 'coverage', coverage_id, geo_id FROM area_coverage
UNION ALL
SELECT 'handoff', contact_id, customer_id FROM typed_contacts WHERE handoff_to_agent
