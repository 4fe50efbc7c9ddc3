-- uses: passing_detail, default_task
SELECT * FROM passing_detail SEMI JOIN default_task USING (task_id)
