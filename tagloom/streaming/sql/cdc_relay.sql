-- uses: change_messages
SELECT seq, table_name, value FROM change_messages WHERE db = 'shop'
