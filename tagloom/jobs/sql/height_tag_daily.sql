-- uses: exact_measurements, height_from_sizes
WITH usable AS (
    SELECT uid, amount::INTEGER AS cm,
           CASE source WHEN 'device' THEN 1 WHEN 'profile' THEN 2 WHEN 'order' THEN 3 ELSE 4 END
               AS standing,
           row_number() OVER (PARTITION BY uid ORDER BY ts_ms DESC, seq DESC) AS age
    FROM exact_measurements
    WHERE kind = 'height' AND status = 'ok' AND epoch_ms(ts_ms) < '2025-05-15'
      AND (source IS DISTINCT FROM 'order' OR epoch_ms(ts_ms) >= '2025-04-15')
), commonest AS (
    SELECT uid, cm FROM usable WHERE age <= 3 GROUP BY uid, cm
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, min(age)) = 1
), measured AS (
    SELECT uid, count(*) AS records, stddev_pop(cm) > 5 + 1e-12 AS conflict,
           first(cm ORDER BY standing, age) AS best
    FROM usable
    GROUP BY uid
)
SELECT uid, CASE WHEN conflict THEN cm ELSE best END AS height_cm,
       CASE WHEN conflict THEN 'conflict' ELSE 'priority' END AS method, records
FROM measured JOIN commonest USING (uid)
UNION ALL
SELECT uid, height_cm, 'size', 0 FROM height_from_sizes ANTI JOIN measured USING (uid)
