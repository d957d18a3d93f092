-- uses: change_messages
SELECT seq, ts_ms, texts['after.id'] AS order_id, texts['after.user_id'] AS uid,
       texts['after.consignee'] AS consignee,
       coalesce(longs['after.create_time'], 0) AS create_time,
       money['after.original_total_amount'] AS original_total_amount,
       money['after.total_amount'] AS total_amount,
       coalesce(longs['after.province_id'], 0) AS province_id,
       CASE WHEN hour(epoch_ms(create_time)) <= 5 THEN '凌晨'
            WHEN hour(epoch_ms(create_time)) <= 8 THEN '早晨'
            WHEN hour(epoch_ms(create_time)) <= 11 THEN '上午'
            WHEN hour(epoch_ms(create_time)) <= 13 THEN '中午'
            WHEN hour(epoch_ms(create_time)) <= 17 THEN '下午'
            WHEN hour(epoch_ms(create_time)) <= 21 THEN '晚上'
            ELSE '夜间' END AS pay_time_slot
FROM change_messages
WHERE table_name = 'order_info' AND texts['after.id'] <> ''
