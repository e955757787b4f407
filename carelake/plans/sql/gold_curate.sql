-- How the text of every date and time column converts, over each record once.
WITH cells(table_name, column_name, text) AS (
    SELECT 'dim_customer', 'date_of_birth', date_of_birth FROM dim_customer
    UNION ALL
    SELECT 'dim_account', unnest(['open_date', 'close_date']), unnest([open_date, close_date])
    FROM dim_account
    UNION ALL
    SELECT 'dim_account', 'offers.presented_date', presented_date FROM made_offers
    UNION ALL
    SELECT 'fact_subscription', unnest(['start_date', 'end_date']), unnest([start_date, end_date])
    FROM fact_subscription
    UNION ALL
    SELECT 'fact_invoice', unnest(['period_start', 'period_end', 'due_date', 'paid_date']),
           unnest([period_start, period_end, due_date, paid_date])
    FROM (SELECT DISTINCT * FROM fact_invoice)
    UNION ALL
    SELECT 'fact_daily_reading', 'reading_date', reading_date
    FROM (SELECT DISTINCT * FROM fact_daily_reading)
    UNION ALL
    SELECT 'fact_outage', unnest(['start_time', 'end_time']), unnest([start_time, end_time])
    FROM (SELECT DISTINCT * FROM fact_outage)
    UNION ALL
    SELECT 'fact_work_order', unnest(['opened_date', 'closed_date']),
           unnest([opened_date, closed_date])
    FROM (SELECT DISTINCT * FROM fact_work_order)
    UNION ALL
    SELECT 'fact_work_order', unnest(['appointments.window_start', 'appointments.window_end']),
           unnest([window_start, window_end])
    FROM visits
    UNION ALL
    SELECT 'fact_contact', 'contact_ts', contact_ts FROM (SELECT DISTINCT * FROM fact_contact)
    UNION ALL
    SELECT 'fact_feedback', 'feedback_date', feedback_date FROM responses
), parsed AS (
    SELECT *, try_cast(
        if(regexp_matches(column_name, '_time$|_ts$|window'),
           regexp_extract(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){1,2}$'),
           regexp_extract(text, '^\d{4}-\d\d-\d\d$')) AS TIMESTAMP) AS value
    FROM cells
)
SELECT table_name, column_name, count(*) AS value_count, count(*) - count(value) AS null_count,
       count(text) - count(value) AS bad_count, min(value) AS earliest, max(value) AS latest
FROM parsed
GROUP BY ALL
