-- Accounts whose latest invoice is an unpaid first bill.
SELECT customer_id, account_id, first_name, last_name, status AS account_status, tenure_months,
       last_invoice_amount, open_balance
FROM account_billing_status
JOIN dim_account USING (account_id) JOIN dim_customer USING (customer_id)
WHERE last_invoice_is_first_bill AND NOT last_invoice_paid
