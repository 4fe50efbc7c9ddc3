SELECT min(date) AS log_date, * EXCLUDE (date), count(*) AS copies FROM user_visit_action GROUP BY ALL
