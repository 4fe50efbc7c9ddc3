-- uses: actions
SELECT DISTINCT user_id, time::DATE AS day, min(time::DATE) OVER (PARTITION BY user_id) AS first_day
FROM actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
