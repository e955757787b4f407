-- The last accepted line of each web session.
SELECT texts[1] AS session_id, texts[2] AS customer_id, times[3] AS session_start,
       times[4] AS session_end, numbers[5] AS duration_seconds, texts[6] AS device_type,
       texts[7] AS browser, texts[8] AS os, texts[9] AS entry_page, texts[10] AS exit_page,
       wholes[11] AS page_views, texts[12] AS referrer, flags[13] AS authenticated,
       flags[14] AS converted
FROM feed_lines
WHERE feed = 'web_sessions' AND accepted
QUALIFY row_number() OVER (PARTITION BY texts[1] ORDER BY file_name DESC, line_no DESC) = 1
