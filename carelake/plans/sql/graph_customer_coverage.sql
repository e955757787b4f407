-- Each customer with the coverage of their area.
SELECT customer_id, geo_id, coverage_id, technology, max_down_mbps, max_up_mbps
FROM dim_customer JOIN area_coverage USING (geo_id)
