-- Each feedback response once.
SELECT DISTINCT * FROM fact_feedback
