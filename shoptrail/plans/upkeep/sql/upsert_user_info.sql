-- uses: final_account_states
SELECT user_id, username, name, age, professional, city, sex, changed_at AS last_changed_at
FROM final_account_states
WHERE NOT closed
