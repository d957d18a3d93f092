-- uses: change_messages
SELECT seq,
       CASE WHEN table_name = 'user_info' THEN 'user_info' WHEN has_source THEN 'user_info_sup_msg'
            ELSE 'rejected' END AS route,
       table_name, value
FROM change_messages
