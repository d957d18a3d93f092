-- uses: change_messages
SELECT seq, longs['after.id'] AS id, texts['after.login_name'] AS login_name,
       texts['after.name'] AS name, texts['after.phone_num'] AS phone_num,
       texts['after.email'] AS email,
       CASE WHEN longs['after.birthday'] > 0 THEN longs['after.birthday'] END AS birthday,
       texts['after.gender'] AS gender, ts_ms
FROM change_messages
WHERE table_name = 'user_info' AND longs['after.id'] IS NOT NULL
  AND (longs['after.birthday'] IS NOT NULL OR coalesce(doc ->> '$.after.birthday', '') = '')
