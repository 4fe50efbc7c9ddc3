-- uses: actions
SELECT DISTINCT user_id, click_category_id AS category_id, time < DATE '2024-03-11' AS is_history
FROM actions
WHERE user_id IS NOT NULL AND is_click AND time IS NOT NULL
