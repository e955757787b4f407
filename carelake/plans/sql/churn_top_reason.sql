-- The largest z-score in the risky direction, with all weights 1.
WITH risky AS (
    SELECT account_id, unnest(range(9)) AS tie,
           unnest([-tenure_months, -autopay, credit_risk, unpaid_ct, -avg_uptime, avg_latency,
                   -avg_csat, cancel_ct, -product_count]) AS value,
           unnest(['short tenure', 'no autopay', 'credit risk', 'unpaid invoices',
                   'degraded service', 'high latency', 'low satisfaction', 'cancellation intent',
                   'few products']) AS reason
    FROM churn_features
), standardized AS (
    SELECT *, (value - avg(value) OVER w) / coalesce(nullif(stddev_pop(value) OVER w, 0), 1) AS z
    FROM risky WINDOW w AS (PARTITION BY tie)
)
SELECT account_id, risk_band, if(risk_band = 'Low', 'stable account', reason) AS top_reason,
       if(risk_band = 'Low', NULL, z) AS contribution
FROM standardized JOIN rule_churn_scores USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY z DESC NULLS LAST, tie) = 1
