-- The cleaned heights and weights, with their amounts still as decimals.
-- uses: measured_numbers
SELECT seq, uid, m.kind, source, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
       number * factor AS amount,
       CASE WHEN uid IS NULL OR ts IS NULL THEN 'incomplete'
            WHEN number IS NULL THEN 'not_numeric'
            WHEN factor IS NULL THEN 'unknown_unit'
            WHEN m.kind = 'weight' AND amount BETWEEN 30 AND 200 THEN 'ok'
            WHEN m.kind = 'weight' OR amount NOT BETWEEN 100 AND 250 THEN 'out_of_range'
            WHEN amount <> floor(amount) THEN 'not_integer'
            WHEN amount IN (111, 123, 222) THEN 'special_number'
            ELSE 'ok' END AS status
FROM measured_numbers m
LEFT JOIN (VALUES
    ('weight', '', 1.0), ('weight', 'kg', 1.0), ('weight', '斤', 0.5), ('weight', 'lb', 0.453592),
    ('weight', 'g', 0.001), ('height', '', 1.0), ('height', 'cm', 1.0), ('height', 'm', 100.0),
    ('height', 'in', 2.54)
) AS units(kind, unit, factor)
       ON units.kind = m.kind AND units.unit = lower(trim(coalesce(m.unit, ''), ' '))
WHERE m.kind IN ('height', 'weight')
