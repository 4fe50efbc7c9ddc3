-- uses: actions
SELECT session_id, bool_or(is_payment) AS paid
FROM actions
WHERE session_id IS NOT NULL AND time IS NOT NULL
GROUP BY session_id
HAVING min(time) >= DATE '2024-03-11' AND (min(time) FILTER (is_payment) <= min(time) + INTERVAL 60 SECOND) IS NOT TRUE
