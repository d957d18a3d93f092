-- uses: measurement_cleaning
WITH dated AS (
    SELECT kind, coalesce(source, 'unknown') AS source, epoch_ms(ts_ms)::DATE AS day,
           CASE WHEN status = 'ok' THEN amount END AS sound
    FROM measurement_cleaning
    WHERE ts_ms IS NOT NULL
), daily AS (
    SELECT kind, source, day, count(sound) AS records, count(*) - count(sound) AS rejected,
           avg(sound) AS mean_amount,
           (SELECT {'mean': avg(b.sound), 'rejected': avg((b.sound IS NULL)::INT)} FROM dated b
            WHERE b.kind = d.kind AND b.source = d.source AND b.day BETWEEN d.day - 7 AND d.day - 1
           ) AS usual
    FROM dated d
    GROUP BY kind, source, day
)
SELECT * EXCLUDE (usual), usual.mean AS baseline, mean_amount / baseline - 1 AS shift,
       rejected / (records + rejected) - usual.rejected AS rejected_rise,
       coalesce(records >= 30 AND abs(shift) > 0.1 + 1e-9
                OR records + rejected >= 30 AND rejected_rise > 0.3 + 1e-9, false) AS alert
FROM daily
