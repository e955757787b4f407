-- Each account's days in order.
SELECT account_id, reading_date AS usage_date,
       row_number() OVER (PARTITION BY account_id ORDER BY reading_date) AS position,
       sum(gb_used)::DOUBLE AS gb_used, sum(minutes_used)::BIGINT AS minutes_used
FROM typed_readings WHERE reading_date IS NOT NULL
GROUP BY account_id, reading_date
