-- The last accepted line of each outage event.
SELECT texts[1] AS event_id, texts[2] AS customer_id, texts[3] AS geo_id, times[4] AS event_time,
       texts[5] AS outage_type, texts[6] AS severity, texts[7] AS status,
       texts[8] AS affected_service, numbers[9] AS duration_minutes, times[10] AS restored_time,
       flags[11] AS reported_by_customer
FROM feed_lines
WHERE feed = 'outage_events' AND accepted
QUALIFY row_number() OVER (PARTITION BY texts[1] ORDER BY file_name DESC, line_no DESC) = 1
