-- uses: leading_categories, default_task
SELECT * FROM leading_categories SEMI JOIN default_task USING (task_id)
