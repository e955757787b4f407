-- Each contact with who handled it.
SELECT contact_id, customer_id, channel, reason, contact_ts,
       if(channel = 'agent' OR handoff_to_agent, 'agent', 'self-service') AS handled_by
FROM typed_contacts
