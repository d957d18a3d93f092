-- uses: user_current_state, birthday_facts
SELECT uid, birth_date, coalesce(sign, '未填写') AS constellation
FROM user_current_state LEFT JOIN birthday_facts USING (birthday)
