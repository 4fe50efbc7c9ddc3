-- Every state of every account. The snapshot's rows come first and have no changed_at.
SELECT * EXCLUDE (change_type), change_type = 'delete' AS closed FROM user_info_change
QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
UNION ALL BY NAME
SELECT *, false AS closed FROM user_info
