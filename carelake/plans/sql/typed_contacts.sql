-- Each contact once, with a typed time.
SELECT * REPLACE (
    try_cast(regexp_extract(contact_ts, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){1,2}$')
             AS TIMESTAMP) AS contact_ts)
FROM (SELECT DISTINCT * FROM fact_contact)
