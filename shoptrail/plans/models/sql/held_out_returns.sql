-- uses: actions
SELECT user_id, bool_or(time::DATE BETWEEN DATE '2024-03-11' AND DATE '2024-03-17') AS came_back
FROM actions
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING min(time) < DATE '2024-03-11'
