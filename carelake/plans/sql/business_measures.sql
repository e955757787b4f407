-- The twelve measures over all data.
SELECT * EXCLUDE (overall, region, segment) FROM headline_measures WHERE overall
