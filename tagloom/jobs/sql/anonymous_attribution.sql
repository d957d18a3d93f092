-- uses: log_identity_stream
SELECT a.seq, a.mid, a.ts, c.uid, c.ts - a.ts AS gap_ms
FROM log_identity_stream a
LEFT JOIN (SELECT * FROM log_identity_stream WHERE uid NOT IN ('', '-1') AND mid <> '') c
       ON c.mid = a.mid AND c.ts BETWEEN a.ts - 1800000 AND a.ts + 1800000
WHERE a.uid IS NULL OR a.uid IN ('', '-1')
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY abs(c.ts - a.ts), c.ts, c.seq) = 1
