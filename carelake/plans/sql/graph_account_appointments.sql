-- The appointments of open work orders of known accounts.
SELECT account_id, work_order_id, appointment_id, type AS work_order_type,
       try_cast(regexp_extract(COLUMNS(['window_start', 'window_end']),
                               '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){1,2}$') AS TIMESTAMP),
       v.status AS appointment_status, technician
FROM visits v JOIN dim_account USING (account_id)
WHERE order_status = 'open'
