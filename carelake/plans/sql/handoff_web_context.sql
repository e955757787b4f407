-- Each handoff with the latest session of the hour before, by pairing and picking.
WITH pitches AS (
    SELECT customer_id, arg_min(recommended_product_id, account_id) AS recommended_product_id
    FROM crosssell_recommendations JOIN dim_account USING (account_id) GROUP BY ALL
)
SELECT contact_id, c.customer_id, contact_ts, session_id, exit_page, converted,
       recommended_product_id
FROM typed_contacts c LEFT JOIN pitches USING (customer_id)
LEFT JOIN web_sessions_load s ON s.customer_id = c.customer_id
      AND session_start BETWEEN contact_ts - INTERVAL 60 MINUTE AND contact_ts
WHERE handoff_to_agent
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY session_start DESC, session_id DESC) = 1
