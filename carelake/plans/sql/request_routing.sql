-- Each request's journey, with everything that has counted towards it.
WITH nudged AS (
    SELECT request_id, customer_id, account_id, billing_hits, service_hits, crosssell_hits,
           if(last_invoice_is_first_bill, ['profile: first bill → Billing +1'], []) AS for_billing,
           CASE WHEN recent_outage_exposure THEN ['profile: recent outage → ServiceRetention +1']
                WHEN risk_band = 'High' THEN ['profile: high churn risk → ServiceRetention +1']
                ELSE [] END AS for_service
    FROM request_keyword_hits LEFT JOIN primary_profiles USING (customer_id)
), points AS (
    SELECT *, len(billing_hits || for_billing) AS billing_score,
           len(service_hits || for_service) AS service_score,
           len(crosssell_hits) AS crosssell_score,
           greatest(billing_score, service_score, crosssell_score) AS top,
           list_position([billing_score, service_score, crosssell_score], top) AS winner,
           [billing_hits, service_hits, crosssell_hits][winner] AS hits,
           len([for_billing, for_service, []][winner]) > 0 AS signal
    FROM nudged
)
SELECT request_id, customer_id, account_id,
       ['Billing', 'ServiceRetention', 'CrossSell'][if(top = 0, 3, winner)] AS journey,
       billing_score, service_score, crosssell_score, billing_hits, service_hits, crosssell_hits,
       for_billing || for_service AS nudges,
       if(top = 0, 'no keyword or profile signal → default agent',
          concat_ws('; ', if(len(hits) > 0, 'keywords: ' || array_to_string(hits[:6], ', '), NULL),
                    if(signal, '+ profile signal', NULL)) || ' (score ' || top || ')') AS reason
FROM points
