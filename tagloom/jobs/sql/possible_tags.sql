-- The tags of every user record with each of the user's supplementary records, or with none.
-- uses: user_records, user_sup_records, birthday_facts
WITH measured AS (
    SELECT *,
           try_cast(regexp_extract(height, '^ *-?\d{1,14}(\.\d{1,6})? *$') AS DECIMAL(20, 6))
               * CASE WHEN lower(unit_height) = 'in' THEN 2.54
                      WHEN lower(unit_height) = 'm' THEN 100.0
                      WHEN unit_height IS NOT NULL THEN 1.0 END AS cm,
           try_cast(regexp_extract(weight, '^ *-?\d{1,14}(\.\d{1,6})? *$') AS DECIMAL(20, 6))
               * CASE WHEN lower(unit_weight) = 'lb' THEN 0.453592
                      WHEN lower(unit_weight) = 'g' THEN 0.001
                      WHEN unit_weight IS NOT NULL THEN 1.0 END AS kg
    FROM user_sup_records
)
SELECT u.seq AS user_seq, s.seq AS sup_seq, id AS user_id, coalesce(login_name, '') AS login_name,
       coalesce(name, '') AS name, coalesce(phone_num, '') AS phone, coalesce(email, '') AS email,
       age, age_group, coalesce(u.gender, s.gender, 'home') AS gender,
       round(cm, 1)::DOUBLE AS height_cm, round(kg, 1)::DOUBLE AS weight_kg,
       sign AS constellation, u.ts_ms AS ts, s.ts_ms AS sup_ts
FROM user_records u
LEFT JOIN measured s ON id = uid
LEFT JOIN birthday_facts USING (birthday)
