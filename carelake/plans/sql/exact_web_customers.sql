-- The exact counts that the web audience estimates approximate.
WITH visits_by_day AS (
    SELECT session_start::DATE AS day, device_type, customer_id
    FROM web_sessions_load WHERE session_start IS NOT NULL
)
SELECT day, device_type, count(*) AS sessions, count(DISTINCT customer_id) AS customers_1d,
       (SELECT count(DISTINCT w.customer_id) FROM visits_by_day w
        WHERE w.device_type IS NOT DISTINCT FROM v.device_type AND v.day - w.day BETWEEN 0 AND 6)
           AS customers_7d
FROM visits_by_day v
GROUP BY day, device_type
