-- uses: account_states
SELECT * FROM account_states QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST) = 1
