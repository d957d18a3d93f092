-- Every page log message with its text fields as a map by path.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM page_log
), fields AS (
    SELECT seq, map(list(fullkey[3:]), list(leaf.value ->> '$')) AS texts
    FROM documents, json_tree(doc) AS leaf
    WHERE json_type(doc) = 'OBJECT' AND leaf.type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY seq
)
SELECT seq, ingest_ms, value, doc, texts,
       coalesce(json_type(doc) = 'OBJECT', false) AS readable,
       coalesce(json_type(doc, '$.common') = 'OBJECT', false) AS has_common,
       try_cast(regexp_extract(texts['ts'], '^-?\d+$') AS BIGINT) AS stated_ts,
       coalesce(stated_ts, ingest_ms) AS ts
FROM documents LEFT JOIN fields USING (seq)
