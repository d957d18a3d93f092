-- uses: user_records, birthday_facts
SELECT id AS uid, birthday, coalesce(sign, '未填写') AS constellation, ts_ms
FROM user_records LEFT JOIN birthday_facts USING (birthday)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1
