-- The internet plans that some line of an area carries.
SELECT geo_id, zip, catalog_id AS plan_id, speed_mbps, price,
       list_sort(list_distinct(list(technology))) AS technologies
FROM area_coverage
JOIN dim_catalog ON speed_mbps <= max_down_mbps AND (speed_mbps < 2000 OR technology = 'Fiber')
WHERE kind = 'plan' AND product_id = 'PROD_INT'
GROUP BY ALL
