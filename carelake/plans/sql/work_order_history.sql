-- The twenty newest work orders of each account.
SELECT account_id,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY opened_date DESC NULLS LAST, work_order_id DESC) AS position,
       work_order_id, type, priority, status, opened_date, closed_date, resolution
FROM typed_work_orders
QUALIFY position <= 20
