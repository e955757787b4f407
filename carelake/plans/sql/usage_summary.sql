-- Total, mean and peak over each account's days.
SELECT account_id, count(usage_date) AS days,
       round(sum(gb), 2) AS total_gb, avg(gb) AS avg_gb, max(gb) AS peak_gb,
       sum(voice)::BIGINT AS total_minutes, avg(voice) AS avg_minutes, max(voice) AS peak_minutes
FROM (SELECT account_id, usage_date, coalesce(gb_used, 0) AS gb, coalesce(minutes_used, 0) AS voice
      FROM dim_account LEFT JOIN usage_series USING (account_id))
GROUP BY ALL
