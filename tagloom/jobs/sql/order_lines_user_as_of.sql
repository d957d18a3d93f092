-- uses: order_lines, user_version_history
SELECT order_seq, detail_seq, l.uid, ts_ms, seq AS version_seq, birthday, gender
FROM order_lines l
LEFT JOIN user_version_history v
       ON v.uid = try_cast(regexp_extract(l.uid, '^-?\d+$') AS BIGINT)
      AND valid_from <= ts_ms AND coalesce(valid_to > ts_ms, true)
