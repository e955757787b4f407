-- Each customer against the outages of their area.
SELECT customer_id, c.geo_id, count(*) FILTER (start_time >= DATE '2026-06-16') AS outages_14d,
       outages_14d > 0 AS exposed_14d,
       count(*) FILTER (start_time >= DATE '2026-05-31') > 0 AS exposed_30d,
       max(start_time) AS last_outage_start
FROM dim_customer c
LEFT JOIN typed_outages o ON o.geo_id = c.geo_id AND start_time < DATE '2026-07-01'
GROUP BY customer_id, c.geo_id
