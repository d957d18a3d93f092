-- uses: order_records, order_detail_records
SELECT o.seq AS order_seq, d.seq AS detail_seq, o.* EXCLUDE (seq),
       detail_id, sku_id, sku_name, sku_num, order_price, split_coupon_amount,
       coalesce(split_activity_amount, 0) AS split_activity_amount,
       coalesce(split_total_amount, 0) AS split_total_amount
FROM order_records o
JOIN order_detail_records d ON o.order_id = d.order_id AND abs(o.ts_ms - d.ts_ms) <= 120000
