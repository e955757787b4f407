-- Each known customer's outage events in time order.
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_time NULLS LAST, event_id)
           AS position,
       event_id, event_time, outage_type, severity, affected_service,
       count(*) OVER (PARTITION BY customer_id) AS event_count
FROM outage_events_load JOIN dim_customer USING (customer_id)
