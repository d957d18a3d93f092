-- uses: change_messages
SELECT seq, ts_ms, texts['after.id'] AS detail_id, texts['after.order_id'] AS order_id,
       coalesce(longs['after.sku_id'], 0) AS sku_id, texts['after.sku_name'] AS sku_name,
       coalesce(longs['after.sku_num'], 0) AS sku_num,
       coalesce(longs['after.create_time'], 0) AS create_time,
       money['after.order_price'] AS order_price,
       money['after.split_coupon_amount'] AS split_coupon_amount,
       money['after.split_activity_amount'] AS split_activity_amount,
       money['after.split_total_amount'] AS split_total_amount
FROM change_messages
WHERE table_name = 'order_detail' AND texts['after.order_id'] <> ''
