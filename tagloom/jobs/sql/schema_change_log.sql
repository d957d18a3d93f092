-- uses: change_messages
SELECT *, row_number() OVER (PARTITION BY db, table_name ORDER BY ts_ms, seq)::INTEGER AS version
FROM (
    SELECT min(seq) AS seq, db, table_name, ts_ms, texts['ddl'] AS ddl, count(*) AS copies
    FROM change_messages
    WHERE ddl IS NOT NULL
    GROUP BY db, table_name, ts_ms, ddl
)
