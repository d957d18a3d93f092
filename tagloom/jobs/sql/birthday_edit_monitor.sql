-- uses: user_records, birthday_facts
WITH edits AS (
    SELECT id, ts_ms, birthday, sign, age, lag(birthday) OVER history AS old_birthday,
           lag(sign) OVER history AS old_sign, lag(age) OVER history AS old_age
    FROM user_records LEFT JOIN birthday_facts USING (birthday)
    WINDOW history AS (PARTITION BY id ORDER BY ts_ms, seq)
    QUALIFY row_number() OVER history > 1 AND birthday IS DISTINCT FROM old_birthday
)
SELECT epoch_ms(ts_ms)::DATE AS day, count(*) AS edits, count(DISTINCT id) AS users,
       count(*) FILTER (old_birthday IS NULL) AS filled,
       count(*) FILTER (birthday IS NULL) AS cleared,
       count(*) FILTER (sign <> old_sign) AS sign_changes,
       count(*) FILTER (age <> old_age) AS year_changes
FROM edits
GROUP BY 1
