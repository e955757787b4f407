-- Each account with its products, open work orders and mean satisfaction.
SELECT account_id, customer_id, (open_date >= DATE '2026-05-16') IS TRUE AS is_new_customer,
       held AS active_products, total_mrc, product_list,
       (SELECT coalesce(list_sort(list(DISTINCT product_id)), []) FROM fact_subscription s
        WHERE s.account_id = a.account_id AND product_id IS NOT NULL) AS owned_products,
       (SELECT count(*) FROM typed_work_orders w
        WHERE w.account_id = a.account_id AND w.status = 'open') AS open_work_orders,
       (SELECT avg(csat) FROM responses f WHERE f.account_id = a.account_id) AS avg_csat
FROM typed_accounts a JOIN account_holdings USING (account_id)
