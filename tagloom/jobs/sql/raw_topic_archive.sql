SELECT topic, epoch_ms(ingest_ms)::DATE AS arrival_day, count(*) AS messages,
       count(*) - count(value) AS null_payloads,
       coalesce(sum(strlen(value)), 0)::BIGINT AS payload_bytes,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM (
    SELECT 'cdc_feed' AS topic, seq, ingest_ms, value FROM cdc_feed
    UNION ALL
    SELECT 'page_log', seq, ingest_ms, value FROM page_log
)
GROUP BY 1, 2
