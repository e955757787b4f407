-- Rounded means, in whole-number arithmetic with halves going away from zero.
WITH totals AS (
    SELECT account_id, count(*) AS readings,
           (sum(uptime_pct) * 100)::BIGINT AS uptime, nullif(count(uptime_pct), 0) AS uptimes,
           (sum(latency_ms) * 100)::BIGINT AS latency, nullif(count(latency_ms), 0) AS latencies
    FROM typed_readings GROUP BY ALL
)
SELECT account_id, readings,
       sign(uptime) * ((2 * abs(uptime) + uptimes) // (2 * uptimes)) / 100 AS avg_uptime,
       sign(latency) * ((abs(latency) + 5 * latencies) // (10 * latencies)) / 10 AS avg_latency_ms
FROM totals
