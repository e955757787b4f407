-- Each data line of the two feeds once, with its fields read as text, times, numbers and flags.
WITH split AS (
    SELECT DISTINCT feed, file_name, line_no, string_split(raw_line, ',') AS fields
    FROM event_lines
    WHERE feed IN ('outage_events', 'web_sessions') AND line_no <> 1 AND raw_line <> ''
)
SELECT feed, file_name, line_no,
       len(fields) = if(feed = 'outage_events', 11, 14) AND fields[1] <> '' AS accepted,
       [nullif(f, '') FOR f IN fields] AS texts,
       [try_cast(regexp_extract(f, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){1,2}$') AS TIMESTAMP)
        FOR f IN fields] AS times,
       [try_cast(regexp_extract(f, '^-?\d+(\.\d+)?$') AS DOUBLE) FOR f IN fields] AS numbers,
       [try_cast(regexp_extract(f, '^-?\d{1,18}$') AS BIGINT) FOR f IN fields] AS wholes,
       [CASE lower(f) WHEN 'true' THEN true WHEN 'false' THEN false END FOR f IN fields] AS flags
FROM split
