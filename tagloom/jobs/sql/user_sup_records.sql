-- uses: change_messages
SELECT seq, longs['after.uid'] AS uid, texts['after.gender'] AS gender,
       texts['after.height'] AS height, texts['after.unit_height'] AS unit_height,
       texts['after.weight'] AS weight, texts['after.unit_weight'] AS unit_weight, ts_ms
FROM change_messages
WHERE table_name = 'user_info_sup_msg' AND longs['after.uid'] IS NOT NULL
