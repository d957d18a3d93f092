-- uses: change_messages
SELECT table_name,
       texts[CASE op WHEN 'd' THEN 'before.' ELSE 'after.' END
             || CASE table_name WHEN 'user_info_sup_msg' THEN 'uid' ELSE 'id' END] AS row_key,
       seq, ts_ms, (doc -> '$.after')::VARCHAR AS image
FROM change_messages
WHERE db = 'shop' AND table_name IS NOT NULL AND row_key <> ''
QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY ts_ms DESC, seq DESC) = 1
    AND op IS DISTINCT FROM 'd'
