-- uses: decode_task_params
SELECT * FROM decode_task_params WHERE runnable
