-- Each customer's contacts in numbers.
SELECT customer_id, count(*) AS contacts, max(contact_ts) AS last_contact_ts,
       count(*) FILTER (reason = 'cancel_request') AS cancel_ct,
       count(*) FILTER (channel = 'agent' OR handoff_to_agent) AS agent_handled,
       contacts - agent_handled AS self_service
FROM typed_contacts WHERE customer_id IS NOT NULL
GROUP BY customer_id
