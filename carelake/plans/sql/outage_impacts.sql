-- Each begun outage with every customer of its area and every service they use.
SELECT outage_id, customer_id, unnest(coalesce(services, ['Internet'])) AS affected_service, geo_id,
       start_time AS event_time, root_cause AS outage_type, severity,
       if(resolved, 'Resolved', 'Detected') AS status, duration_hours * 60 AS duration_minutes,
       if(resolved, start_time + to_seconds(round(duration_hours * 3600)), NULL) AS restored_time
FROM typed_outages JOIN dim_customer USING (geo_id) LEFT JOIN customer_services USING (customer_id)
WHERE start_time < DATE '2026-07-01'
