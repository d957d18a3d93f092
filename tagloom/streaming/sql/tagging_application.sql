-- uses: user_tags_backfill, device_events, order_lines
SELECT uid, count(*) FILTER (branch = 'tags') AS tag_rows, count(*) FILTER (branch = 'log') AS pv,
       count(*) FILTER (branch = 'orders') AS order_rows
FROM (
    SELECT user_id::VARCHAR AS uid, 'tags' AS branch FROM user_tags_backfill
    UNION ALL SELECT uid, 'log' FROM device_events
    UNION ALL SELECT uid, 'orders' FROM order_lines
)
WHERE uid IS NOT NULL
GROUP BY uid
