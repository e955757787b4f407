-- First bills by kind of charge, with the billing questions asked while they were payable.
WITH parts AS (
    SELECT invoice_id,
           sum(amount) FILTER (category = 'recurring') AS monthly,
           sum(amount) FILTER (category = 'one-time') AS once,
           sum(amount) FILTER (category = 'usage') AS used,
           sum(amount) FILTER (category = 'credit') AS credited,
           sum(amount) FILTER ((category IN ('recurring', 'one-time', 'usage', 'credit'))
                               IS NOT TRUE) AS other
    FROM issued_lines GROUP BY ALL
)
SELECT invoice_id, account_id, customer_id,
       round(coalesce(monthly, 0), 2) AS recurring_amount,
       round(coalesce(once, 0), 2) AS one_time_amount, round(coalesce(used, 0), 2) AS usage_amount,
       round(coalesce(credited, 0), 2) AS credit_amount,
       round(coalesce(other, 0), 2) AS other_amount, round(amount - recurring_amount, 2) AS excess,
       (SELECT count(*) FROM typed_contacts c
        WHERE c.customer_id = a.customer_id AND reason = 'billing_question'
          AND contact_ts::DATE BETWEEN period_end AND due_date) AS billing_contacts
FROM typed_invoices JOIN dim_account a USING (account_id) LEFT JOIN parts USING (invoice_id)
WHERE is_first_bill
