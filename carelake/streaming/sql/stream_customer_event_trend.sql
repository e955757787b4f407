-- Once all lines have arrived, the stream holds the trend of a single pass.
SELECT * FROM customer_event_trend
