-- The stated edges whose two ends are vertices.
WITH stated(edge_type, src_type, src_id, dst_type, dst_id) AS (
    SELECT 'customer_owns_account', 'Customer', customer_id, 'Account', account_id
    FROM dim_account
    UNION SELECT 'customer_has_location', 'Customer', customer_id, 'Geography', geo_id
    FROM dim_customer
    UNION SELECT 'customer_is_contacted', 'Customer', customer_id, 'Contact', contact_id
    FROM fact_contact
    UNION SELECT 'customer_has_outage_event', 'Customer', customer_id, 'OutageEvent', event_id
    FROM outage_events_load
    UNION SELECT 'customer_has_web_session', 'Customer', customer_id, 'WebSession', session_id
    FROM web_sessions_load
    UNION SELECT 'account_has_subscription', 'Account', account_id, 'Subscription', subscription_id
    FROM fact_subscription
    UNION SELECT 'account_has_invoice', 'Account', account_id, 'Invoice', invoice_id
    FROM fact_invoice
    UNION SELECT 'account_has_workorder', 'Account', account_id, 'WorkOrder', work_order_id
    FROM fact_work_order
    UNION SELECT 'subscription_for_product', 'Subscription', subscription_id, 'Product', product_id
    FROM fact_subscription
    UNION SELECT 'subscription_has_plan', 'Subscription', subscription_id, 'Plan', plan_id
    FROM fact_subscription
    UNION SELECT 'workorder_has_appointment', 'WorkOrder', work_order_id,
                 'Appointment', appointment_id
    FROM visits
    UNION SELECT 'geo_has_coverage', 'Geography', geo_id, 'Coverage', coverage_id
    FROM area_coverage
    UNION SELECT 'outage_event_in_geography', 'OutageEvent', event_id, 'Geography', geo_id
    FROM outage_events_load
)
SELECT stated.*
FROM stated
JOIN graph_vertices s ON s.vertex_type = src_type AND s.vertex_id = src_id
JOIN graph_vertices d ON d.vertex_type = dst_type AND d.vertex_id = dst_id
