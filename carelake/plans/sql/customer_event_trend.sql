-- The current records of each customer and day.
WITH records(feed, customer_id, day, seconds) AS (
    SELECT 'outage_events', customer_id, event_time::DATE, duration_minutes * 60
    FROM outage_events_load
    UNION ALL
    SELECT 'web_sessions', customer_id, session_start::DATE, duration_seconds FROM web_sessions_load
)
SELECT feed, customer_id, day, count(*) AS records, coalesce(sum(seconds), 0) AS total_seconds
FROM records WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
