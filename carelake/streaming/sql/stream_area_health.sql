-- The readings of each area and day.
SELECT geo_id, reading_date, count(*) AS readings,
       count(*) FILTER (uptime_pct < 99.5 OR latency_ms >= 45 OR packet_loss_pct >= 1)
           AS unhealthy_readings,
       avg(uptime_pct) AS avg_uptime, (sum(uptime_pct - 99) < 0) IS TRUE AS degraded
FROM area_readings WHERE reading_date IS NOT NULL
GROUP BY ALL
