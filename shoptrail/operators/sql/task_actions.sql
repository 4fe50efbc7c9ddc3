-- uses: actions, runnable_tasks
SELECT task_id, actions.*
FROM actions JOIN runnable_tasks ON date BETWEEN start_date::VARCHAR AND end_date::VARCHAR
