-- The hourly load of each journey.
SELECT date_trunc('hour', contact_ts) AS hour_start, journey, count(*) AS messages,
       count(*) FILTER (handoff_to_agent) AS handoffs
FROM message_routing JOIN typed_contacts USING (contact_id)
GROUP BY ALL
