-- uses: session_stats, default_task
SELECT * FROM session_stats SEMI JOIN default_task USING (task_id)
