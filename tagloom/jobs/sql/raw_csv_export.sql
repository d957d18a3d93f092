SELECT seq, ingest_ms, msg_key, value FROM page_log ORDER BY seq LIMIT 99999
