-- Each area outage once, with a typed start.
SELECT * REPLACE (
    try_cast(regexp_extract(start_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){1,2}$')
             AS TIMESTAMP) AS start_time)
FROM (SELECT DISTINCT * FROM fact_outage)
