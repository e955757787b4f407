-- Once all outages have arrived, the stream holds the events of a single pass.
SELECT * FROM outage_impacts
