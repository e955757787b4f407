-- The current state of each outage event, with its first status and number of lines.
WITH history AS (
    SELECT texts[1] AS event_id, first(texts[7] ORDER BY file_name, line_no) AS first_status,
           count(*) AS line_count
    FROM feed_lines WHERE feed = 'outage_events' AND accepted GROUP BY ALL
)
SELECT event_id, customer_id, status, duration_minutes, restored_time, first_status, line_count
FROM outage_events_load JOIN history USING (event_id)
