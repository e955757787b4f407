-- The profiles of customers who were handed over to an agent.
SELECT * FROM primary_profiles
WHERE customer_id IN (SELECT customer_id FROM fact_contact WHERE handoff_to_agent)
