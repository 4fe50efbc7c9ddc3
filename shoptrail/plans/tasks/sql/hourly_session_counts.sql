-- uses: passing_sessions
SELECT task_id, start_time::DATE AS start_date, hour(start_time)::INT AS start_hour, count(*) AS hour_sessions
FROM passing_sessions
WHERE start_time IS NOT NULL
GROUP BY ALL
