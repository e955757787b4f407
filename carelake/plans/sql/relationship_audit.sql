-- Every foreign key value against the ids of its parent.
WITH uses(child_table, child_column, parent, id) AS (
    SELECT 'dim_customer', 'geo_id', 'area', geo_id FROM dim_customer
    UNION ALL SELECT 'fact_outage', 'geo_id', 'area', geo_id FROM typed_outages
    UNION ALL SELECT 'dim_account', 'customer_id', 'customer', customer_id FROM dim_account
    UNION ALL SELECT 'fact_contact', 'customer_id', 'customer', customer_id FROM typed_contacts
    UNION ALL SELECT 'fact_subscription', 'account_id', 'account', account_id FROM fact_subscription
    UNION ALL SELECT 'fact_invoice', 'account_id', 'account', account_id FROM typed_invoices
    UNION ALL SELECT 'fact_daily_reading', 'account_id', 'account', account_id FROM typed_readings
    UNION ALL SELECT 'fact_work_order', 'account_id', 'account', account_id FROM typed_work_orders
    UNION ALL SELECT 'fact_feedback', 'account_id', 'account', account_id FROM responses
    UNION ALL SELECT 'fact_subscription', 'product_id', 'product', product_id FROM fact_subscription
    UNION ALL SELECT 'fact_subscription', 'plan_id', 'plan', plan_id FROM fact_subscription
    UNION ALL SELECT 'fact_subscription', 'device_id', 'device', device_id FROM fact_subscription
    UNION ALL SELECT 'dim_account', 'offers.promotion_id', 'promotion', promotion_id
              FROM made_offers
), parents(parent, id, found) AS (
    SELECT 'area', geo_id, true FROM dim_geography
    UNION ALL SELECT 'customer', customer_id, true FROM dim_customer
    UNION ALL SELECT 'account', account_id, true FROM dim_account
    UNION ALL SELECT kind, catalog_id, true FROM dim_catalog
)
SELECT child_table, child_column, count(*) AS child_rows, count(*) - count(id) AS null_keys,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS orphan_keys
FROM uses LEFT JOIN parents USING (parent, id)
GROUP BY ALL
