-- Each record, valid until the customer's next one of the same feed.
WITH records AS (
    SELECT customer_id, 'outage_events' AS feed, event_id AS record_id, event_time AS valid_from,
           severity, status
    FROM outage_events_load
    UNION ALL BY NAME
    SELECT customer_id, 'web_sessions' AS feed, session_id AS record_id,
           session_start AS valid_from, device_type, exit_page, converted
    FROM web_sessions_load
)
SELECT customer_id, feed, row_number() OVER in_time AS position, record_id, valid_from,
       lead(valid_from) OVER in_time AS valid_to, severity, status, device_type, exit_page,
       converted
FROM records JOIN dim_customer USING (customer_id)
WHERE valid_from IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id, feed ORDER BY valid_from, record_id)
