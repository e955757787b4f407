-- Subscriptions with typed dates.
SELECT * EXCLUDE (start_date, end_date),
       try_cast(regexp_extract(COLUMNS(['start_date', 'end_date']), '^\d{4}-\d\d-\d\d$') AS DATE)
FROM fact_subscription
