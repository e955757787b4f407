-- Each reading once, with a typed date and exact decimals.
SELECT account_id, minutes_used,
       try_cast(regexp_extract(reading_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS reading_date,
       COLUMNS(['gb_used', 'latency_ms', 'packet_loss_pct', 'uptime_pct'])::DECIMAL(18, 2)
FROM (SELECT DISTINCT * FROM fact_daily_reading)
