-- Sessions by comparing each view with the one before it.
WITH views AS (
    SELECT DISTINCT event_id, user_id, ts::TIMESTAMP AS ts, event_type FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
    SELECT *, if(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, 1, 0)
                  AS opens
    FROM views
), assigned AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       first(event_type ORDER BY ts, event_id, event_type NULLS FIRST) AS entry_page,
       last(event_type ORDER BY ts, event_id, event_type NULLS FIRST) AS exit_page,
       count(*) AS page_views, bool_or(event_type = 'signup') IS TRUE AS authenticated,
       bool_or(event_type = 'purchase') IS TRUE AS converted
FROM assigned
GROUP BY user_id, session_no
