-- uses: session_length_histograms, default_task
SELECT * FROM session_length_histograms SEMI JOIN default_task USING (task_id)
