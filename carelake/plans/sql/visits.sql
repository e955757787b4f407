-- One row per appointment, with its work order.
SELECT account_id, work_order_id, type, status AS order_status,
       unnest(appointments, recursive := true)
FROM typed_work_orders
