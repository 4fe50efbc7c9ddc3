-- uses: log_and_feed, runnable_tasks
SELECT task_id, log_and_feed.*
FROM log_and_feed JOIN runnable_tasks ON date BETWEEN start_date::VARCHAR AND end_date::VARCHAR
WHERE session_id IS NOT NULL
