-- uses: log_messages
SELECT seq, texts['common.mid'] AS mid, texts['common.uid'] AS uid, ts
FROM log_messages
WHERE has_common
