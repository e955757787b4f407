-- What is known about each account whose customer exists, one correlated question at a time.
SELECT a.* EXCLUDE (offers), c.* EXCLUDE (customer_id),
       (SELECT count(*) FROM typed_invoices i WHERE i.account_id = a.account_id AND NOT paid)
           AS unpaid_ct,
       (SELECT avg(uptime_pct) FROM typed_readings r WHERE r.account_id = a.account_id) AS uptime,
       (SELECT sum(uptime_pct - 99) < 0 FROM typed_readings r WHERE r.account_id = a.account_id)
           AS degraded,
       (SELECT avg(latency_ms) FROM typed_readings r WHERE r.account_id = a.account_id) AS latency,
       (SELECT avg(csat) FROM responses f WHERE f.account_id = a.account_id) AS mean_csat,
       (SELECT count(*) FROM typed_contacts k
        WHERE k.customer_id = a.customer_id AND reason = 'cancel_request') AS cancel_ct
FROM typed_accounts a JOIN dim_customer c USING (customer_id)
