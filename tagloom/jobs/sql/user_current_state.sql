-- uses: user_changes, birthday_facts
SELECT id AS uid, login_name, name, phone_num, email, birthday, gender,
       CASE WHEN age >= 0 THEN age_group END AS age_group, ts_ms
FROM user_changes LEFT JOIN birthday_facts USING (birthday)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1 AND NOT deleted
