-- The twelve measures by region and segment.
SELECT * EXCLUDE (overall) FROM headline_measures WHERE NOT overall
