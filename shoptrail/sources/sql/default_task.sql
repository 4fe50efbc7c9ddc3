-- uses: runnable_tasks
SELECT * FROM runnable_tasks ORDER BY task_id LIMIT 1
