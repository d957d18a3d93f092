-- uses: change_messages
WITH images AS (
    SELECT table_name, ts_ms, doc -> '$.after' AS image,
           count(*) OVER (PARTITION BY table_name) AS messages
    FROM change_messages
    WHERE table_name IS NOT NULL AND has_after
)
SELECT table_name, entry.key AS field, count(*) AS present, messages - present AS absent,
       count(*) FILTER (entry.type = 'NULL') AS json_nulls,
       count(*) FILTER (entry.type = 'VARCHAR') AS json_strings,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM images, json_each(image) AS entry
GROUP BY table_name, field, messages
