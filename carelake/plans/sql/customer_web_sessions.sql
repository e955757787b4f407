-- Each known customer's web sessions in time order.
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY session_start NULLS LAST, session_id)
           AS position,
       session_id, session_start, entry_page, exit_page, converted,
       count(*) OVER (PARTITION BY customer_id) AS session_count
FROM web_sessions_load JOIN dim_customer USING (customer_id)
