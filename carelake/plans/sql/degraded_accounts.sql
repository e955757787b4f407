-- Live accounts of exposed customers.
SELECT account_id, customer_id, geo_id,
       (SELECT coalesce(list_sort(list_distinct(list(technology))), []) FROM area_coverage v
        WHERE v.geo_id = e.geo_id) AS technologies,
       (SELECT count(*) FROM typed_work_orders w
        WHERE w.account_id = a.account_id AND w.status = 'open') AS open_work_orders
FROM dim_account a JOIN outage_exposure e USING (customer_id)
WHERE exposed_14d AND status IN ('active', 'suspended')
