-- uses: change_messages, log_messages
WITH timed AS (
    SELECT 'cdc_feed' AS topic, seq, ingest_ms, ts_ms AS ts, longs['ts_ms'] AS stated_ts
    FROM change_messages WHERE readable
    UNION ALL
    SELECT 'page_log', seq, ingest_ms, ts, stated_ts FROM log_messages WHERE readable
), lagging AS (
    SELECT *, greatest(0, max(ts) OVER earlier - ts) AS lateness
    FROM timed
    WINDOW earlier AS (
        PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, epoch_ms(ingest_ms)::DATE AS arrival_day, count(*) AS messages,
       count(*) FILTER (lateness >= 3000) AS late_3s,
       count(*) FILTER (lateness >= 20000) AS late_20s,
       max(lateness) AS max_lateness_ms, count(*) - count(stated_ts) AS without_time
FROM lagging
GROUP BY 1, 2
