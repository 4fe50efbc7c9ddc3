-- uses: default_task
SELECT * FROM user_visit_action SEMI JOIN default_task ON date BETWEEN start_date::VARCHAR AND end_date::VARCHAR
