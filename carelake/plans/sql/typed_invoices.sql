-- Each invoice once, with typed dates.
SELECT * EXCLUDE (period_start, period_end, due_date, paid_date),
       try_cast(regexp_extract(COLUMNS(['period_start', 'period_end', 'due_date', 'paid_date']),
                               '^\d{4}-\d\d-\d\d$') AS DATE)
FROM (SELECT DISTINCT * FROM fact_invoice)
