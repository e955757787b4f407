-- Once all views have arrived, the stream holds the sessions of a single pass.
SELECT * FROM click_sessions
