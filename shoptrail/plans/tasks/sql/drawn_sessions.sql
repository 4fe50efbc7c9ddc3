-- uses: passing_sessions, hourly_sample_quotas
SELECT s.task_id, strftime(s.start_time, '%Y-%m-%d_%H') AS start_hour,
  (row_number() OVER (PARTITION BY s.task_id, q.start_date, q.start_hour ORDER BY md5('42:' || session_id)))::INT
    AS draw_no,
  session_id, s.start_time::VARCHAR AS start_time,
  nullif(array_to_string(list_sort(searched), ','), '') AS search_keywords,
  nullif(array_to_string(list_sort(clicked), ','), '') AS click_category_ids
FROM passing_sessions s JOIN hourly_sample_quotas q
  ON s.task_id = q.task_id AND s.start_time::DATE = q.start_date AND hour(s.start_time) = q.start_hour
QUALIFY draw_no <= quota
