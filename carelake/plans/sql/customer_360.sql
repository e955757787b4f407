-- The profile, put together from the statements for its parts.
SELECT f.customer_id, account_id, first_name, last_name, email, phone, segment, tenure_months,
       status AS account_status, open_date,
       (open_date >= DATE '2026-05-16') IS TRUE AS is_new_customer, autopay, credit_class,
       city, state, region, zip, held AS active_products, total_mrc, product_list,
       last_invoice_amount, last_invoice_due, last_invoice_paid, last_invoice_is_first_bill,
       open_balance,
       (SELECT count(*) FROM typed_work_orders w
        WHERE w.account_id = f.account_id AND w.status = 'open') AS open_work_orders,
       last_contact_ts, exposed_14d AS recent_outage_exposure, churn_probability, risk_band,
       top_reason AS churn_top_reason, recommended_product_id AS top_crosssell_product,
       recommended_promotion_id AS top_crosssell_promo, score AS top_crosssell_score
FROM account_facts f
JOIN account_holdings USING (account_id)
JOIN account_billing_status USING (account_id)
JOIN rule_churn_scores USING (account_id, customer_id)
JOIN outage_exposure USING (customer_id)
LEFT JOIN contact_rollup USING (customer_id)
LEFT JOIN crosssell_recommendations USING (account_id)
LEFT JOIN dim_geography g ON g.geo_id = f.geo_id
