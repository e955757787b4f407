-- Each work order once, with typed dates.
SELECT * EXCLUDE (opened_date, closed_date),
       try_cast(regexp_extract(COLUMNS(['opened_date', 'closed_date']),
                               '^\d{4}-\d\d-\d\d$') AS DATE)
FROM (SELECT DISTINCT * FROM fact_work_order)
