-- uses: tag_table_upsert
WITH texts AS (
    SELECT user_id::VARCHAR AS user_id, login_name, name, phone, email, age::VARCHAR AS age,
           age_group, gender, printf('%.1f', height_cm) AS height_cm,
           printf('%.1f', weight_kg) AS weight_kg, constellation, ts::VARCHAR AS ts
    FROM tag_table_upsert
)
SELECT user_id, json_merge_patch('{}', to_json(texts))::VARCHAR AS value,
       len(json_keys(value))::INTEGER AS field_count, age, height_cm, weight_kg
FROM texts
