-- uses: exact_measurements
SELECT uid, round(amount)::INTEGER AS weight_kg, source, ts_ms, seq
FROM exact_measurements
WHERE kind = 'weight' AND status = 'ok' AND epoch_ms(ts_ms) < '2025-05-15'
QUALIFY row_number() OVER (
    PARTITION BY uid
    ORDER BY CASE source WHEN 'device' THEN 1 WHEN 'order' THEN 2 ELSE 3 END, ts_ms DESC, seq DESC
) = 1
