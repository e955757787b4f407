-- Accounts with their opening date typed; text that is not exactly a real date is null.
SELECT * REPLACE (try_cast(regexp_extract(open_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS open_date)
FROM dim_account
