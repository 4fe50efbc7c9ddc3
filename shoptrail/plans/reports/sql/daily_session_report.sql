-- uses: sessions
SELECT start_time::DATE AS start_date, count(*) AS session_count, count(DISTINCT user_id) AS user_count,
  count(*) FILTER (step_length = 1) AS bounces, count(*) FILTER (ordered) AS ordering_sessions,
  count(*) FILTER (paid) AS paying_sessions, paying_sessions / session_count AS pay_rate,
  avg(step_length) AS mean_step_length, median(visit_length) AS median_visit_length
FROM sessions
WHERE start_time IS NOT NULL
GROUP BY start_date
