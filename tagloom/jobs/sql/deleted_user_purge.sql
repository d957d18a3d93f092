-- uses: change_messages, log_messages, user_changes, user_current_state
WITH gone AS (
    SELECT id FROM user_changes EXCEPT SELECT uid FROM user_current_state
), images AS (
    SELECT *, IF(has_after, 'after.', 'before.') AS image FROM change_messages
), owned AS (
    SELECT 'cdc_feed' AS table_name, readable,
           IF(table_name = 'user_info', longs[image || 'id'],
              coalesce(longs[image || 'uid'], longs[image || 'user_id'])) AS owner
    FROM images
    UNION ALL
    SELECT 'page_log', readable, try_cast(regexp_extract(texts['common.uid'], '^-?\d+$') AS BIGINT)
    FROM log_messages
    UNION ALL SELECT 'user_actions', true, uid FROM user_actions
    UNION ALL SELECT 'body_measurements', true, uid FROM body_measurements
    UNION ALL SELECT 'service_chats', true, uid FROM service_chats
)
SELECT table_name, count(readable) - count(id) AS kept,
       count(*) FILTER (NOT readable) AS unreadable,
       count(id) AS removed, count(DISTINCT id) AS removed_users
FROM unnest(['cdc_feed', 'page_log', 'user_actions', 'body_measurements', 'service_chats'])
    AS names(table_name)
LEFT JOIN owned USING (table_name)
LEFT JOIN gone ON owner = id
GROUP BY table_name
