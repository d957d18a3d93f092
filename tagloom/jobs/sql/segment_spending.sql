-- uses: order_records, user_current_state, zodiac_tag_daily
WITH latest_orders AS (
    SELECT order_id, total_amount, try_cast(regexp_extract(uid, '^-?\d+$') AS BIGINT) AS buyer
    FROM order_records
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, seq DESC) = 1
), members AS (
    SELECT uid, 'age_group' AS tag, coalesce(age_group, 'unknown') AS tag_value
    FROM user_current_state
    UNION ALL
    SELECT uid, 'constellation', constellation FROM zodiac_tag_daily
)
SELECT tag, tag_value, count(DISTINCT uid) AS users, count(DISTINCT buyer) AS buyers,
       count(order_id) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(26, 2) AS amount,
       median(total_amount::DECIMAL(18, 3))::DOUBLE AS median_amount
FROM members LEFT JOIN latest_orders ON buyer = uid
GROUP BY tag, tag_value
