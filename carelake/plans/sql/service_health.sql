-- The verdict on each account's day.
SELECT account_id, reading_date, count(*) AS readings,
       count(*) FILTER (uptime_pct < 99.5 OR latency_ms >= 45 OR packet_loss_pct >= 1)
           AS unhealthy_readings,
       CASE WHEN unhealthy_readings > 0 THEN false
            WHEN count(uptime_pct + latency_ms + packet_loss_pct) = readings THEN true
       END AS healthy
FROM typed_readings WHERE reading_date IS NOT NULL
GROUP BY account_id, reading_date
