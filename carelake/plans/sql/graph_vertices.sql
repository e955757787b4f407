-- The records of the thirteen entity types.
SELECT 'Customer' AS vertex_type, customer_id AS vertex_id FROM dim_customer
UNION SELECT 'Account', account_id FROM dim_account
UNION SELECT 'Geography', geo_id FROM dim_geography
UNION SELECT 'Coverage', coverage_id FROM area_coverage
UNION SELECT 'Product', catalog_id FROM dim_catalog WHERE kind = 'product'
UNION SELECT 'Plan', catalog_id FROM dim_catalog WHERE kind = 'plan'
UNION SELECT 'Subscription', subscription_id FROM fact_subscription
UNION SELECT 'Invoice', invoice_id FROM fact_invoice
UNION SELECT 'WorkOrder', work_order_id FROM fact_work_order
UNION SELECT 'Appointment', appointment_id FROM visits
UNION SELECT 'Contact', contact_id FROM fact_contact
UNION SELECT 'OutageEvent', event_id FROM outage_events_load
UNION SELECT 'WebSession', session_id FROM web_sessions_load
