-- uses: sessions, account_states
SELECT session_id, user_id, start_time, change_id, age, professional, city, sex
FROM sessions JOIN account_states USING (user_id)
WHERE start_time >= coalesce(changed_at, start_time)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY changed_at DESC NULLS LAST) = 1 AND NOT closed
