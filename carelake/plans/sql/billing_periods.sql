-- Of an account's first twelve months: the first, and all that are over.
WITH months AS (
    SELECT account_id, unnest(range(12)) AS period_no,
           make_date(year(open_date), month(open_date), least(day(open_date), 28)) AS anchor
    FROM typed_accounts WHERE open_date IS NOT NULL
)
SELECT account_id, period_no, (anchor + to_months(period_no::INT))::DATE AS period_start,
       (anchor + to_months(period_no::INT + 1))::DATE - 1 AS period_end,
       period_no = 0 AS is_first_bill
FROM months
WHERE period_no = 0 OR period_end < DATE '2026-06-30'
