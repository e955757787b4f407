-- Each outage against the contacts and readings of its area.
SELECT outage_id, o.geo_id, start_time,
       (SELECT count(*) FROM dim_customer c WHERE c.geo_id = o.geo_id) AS customers,
       count(contact_id) AS contacts, count(DISTINCT customer_id) AS callers,
       count(*) FILTER (reason = 'cancel_request') AS cancel_requests,
       (SELECT avg(uptime_pct) FROM area_readings r
        WHERE r.geo_id = o.geo_id AND reading_date = start_time::DATE) AS uptime_on_day,
       (SELECT avg(uptime_pct) FROM area_readings r
        WHERE r.geo_id = o.geo_id AND start_time::DATE - reading_date BETWEEN 1 AND 7)
           AS uptime_before
FROM typed_outages o
LEFT JOIN (SELECT * FROM typed_contacts JOIN dim_customer USING (customer_id)) k
       ON k.geo_id = o.geo_id AND contact_ts >= start_time
      AND contact_ts < start_time + INTERVAL 24 HOUR
WHERE o.geo_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY outage_id, o.geo_id, start_time
