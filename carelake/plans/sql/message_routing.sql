-- The journey with the most points, and why.
WITH bids AS (
    SELECT contact_id, customer_id, unnest([1, 2, 3]) AS tie,
           unnest(['Billing', 'ServiceRetention', 'CrossSell']) AS name,
           unnest([billing_hits, service_hits, crosssell_hits]) AS hits,
           unnest([last_invoice_is_first_bill IS TRUE,
                   (recent_outage_exposure OR risk_band = 'High') IS TRUE, false]) AS signal
    FROM typed_contacts JOIN message_keyword_hits USING (contact_id)
    LEFT JOIN primary_profiles USING (customer_id)
), scored AS (
    SELECT *, len(hits) + signal::INT AS score,
           concat_ws('; ', if(len(hits) > 0, 'keywords: ' || array_to_string(hits[:6], ', '), NULL),
                     if(signal, '+ profile signal', NULL)) || ' (score ' || score || ')' AS why
    FROM bids
)
SELECT contact_id, customer_id,
       if(max(score) = 0, 'CrossSell', first(name ORDER BY score DESC, tie)) AS journey,
       max(score) FILTER (tie = 1) AS billing_score, max(score) FILTER (tie = 2) AS service_score,
       max(score) FILTER (tie = 3) AS crosssell_score,
       if(max(score) = 0, 'no keyword or profile signal → default agent',
          first(why ORDER BY score DESC, tie)) AS reason
FROM scored
GROUP BY contact_id, customer_id
