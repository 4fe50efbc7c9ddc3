-- uses: actions
SELECT log_date, session_id, user_id, time, unnest(mentioned, recursive := true) FROM actions
