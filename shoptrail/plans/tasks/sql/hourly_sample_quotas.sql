-- uses: hourly_session_counts
SELECT *, least(hour_sessions, floor(hour_sessions::DOUBLE / day_sessions * per_day)::BIGINT) AS quota
FROM (
  SELECT *, (sum(hour_sessions) OVER (PARTITION BY task_id, start_date))::BIGINT AS day_sessions,
    100 // count(DISTINCT start_date) OVER (PARTITION BY task_id) AS per_day
  FROM hourly_session_counts
)
