-- Every change message with its envelope, and its row images as maps of typed fields.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM cdc_feed
), leaves AS (
    SELECT seq, fullkey[3:] AS path, leaf.value ->> '$' AS text
    FROM documents, json_tree(doc) AS leaf
    WHERE json_type(doc) = 'OBJECT' AND leaf.type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), fields AS (
    SELECT seq,
           map(list(path), list(text)) AS texts,
           map(list(path), list(try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT))) AS longs,
           map(list(path), list(try_cast(
               regexp_extract(text, '^ *-?\d{1,14}(\.\d{1,6})? *$') AS DECIMAL(16, 2)))) AS money
    FROM leaves
    GROUP BY seq
)
SELECT seq, ingest_ms, value, doc, texts, longs, money,
       coalesce(json_type(doc) = 'OBJECT', false) AS readable,
       coalesce(json_type(doc, '$.source') = 'OBJECT', false) AS has_source,
       coalesce(json_type(doc, '$.after') = 'OBJECT', false) AS has_after,
       texts['source.db'] AS db,
       texts['source.table'] AS table_name,
       texts['op'] AS op,
       coalesce(longs['ts_ms'], ingest_ms) AS ts_ms
FROM documents LEFT JOIN fields USING (seq)
