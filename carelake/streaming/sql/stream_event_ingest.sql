-- The accepted and rejected lines of each file.
SELECT feed, file_name, count(*) FILTER (l.accepted) AS accepted,
       count(*) FILTER (NOT l.accepted) AS rejected,
       min(time) FILTER (l.accepted) AS earliest, max(time) FILTER (l.accepted) AS latest
FROM (SELECT *, if(feed = 'outage_events', times[4], times[3]) AS time FROM feed_lines) l
GROUP BY feed, file_name
