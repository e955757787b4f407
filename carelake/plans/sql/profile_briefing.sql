-- The customer's name, then each line that applies.
SELECT account_id, customer_id, concat_ws(
    chr(10),
    trim(concat(first_name, ' ', last_name), ' '),
    if(last_invoice_is_first_bill,
       '- This is their FIRST bill: $' || coalesce(printf('%.2f', last_invoice_amount), '?')
           || ' (includes one-time activation + proration).', NULL),
    if(open_balance <> 0, printf('- Open balance: $%.2f.', open_balance), NULL),
    if(risk_band = 'High',
       '- HIGH churn risk (' || churn_top_reason || '). Consider a retention/loyalty credit.',
       NULL),
    if(recent_outage_exposure, '- Recent outage in their area — a service credit may apply.', NULL),
    printf('- Cross-sell opportunity: %s (score %.3f).', top_crosssell_product, top_crosssell_score)
) AS briefing
FROM customer_360
