-- uses: change_messages, log_messages
SELECT topic, seq,
       CASE WHEN value IS NULL THEN 'null_payload' WHEN trim(value, ' ') = '' THEN 'empty'
            WHEN NOT readable THEN 'unreadable' ELSE lack END AS reason,
       value
FROM (
    SELECT 'cdc_feed' AS topic, seq, value, readable,
           CASE WHEN NOT has_source THEN 'no_source' END AS lack
    FROM change_messages
    UNION ALL
    SELECT 'page_log', seq, value, readable,
           CASE WHEN NOT has_common THEN 'no_common' WHEN texts['common.os'] IS NULL THEN 'no_os'
                WHEN texts['common.uid'] = '' THEN 'empty_uid' END
    FROM log_messages
)
WHERE reason IS NOT NULL
