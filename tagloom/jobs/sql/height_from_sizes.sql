-- uses: measured_numbers
SELECT uid,
       CASE WHEN kind = 'clothing_size' THEN
                CASE upper(trim(value, ' ')) WHEN 'XS' THEN 155 WHEN 'S' THEN 160 WHEN 'M' THEN 165
                     WHEN 'L' THEN 170 WHEN 'XL' THEN 175 WHEN 'XXL' THEN 180 END
            WHEN kind = 'shoe_size' AND number >= 34 THEN
                CASE WHEN number < 37 THEN 155 WHEN number < 39 THEN 162 WHEN number < 41 THEN 169
                     WHEN number < 43 THEN 177 WHEN number < 47 THEN 184 END
       END AS height_cm,
       kind, seq
FROM measured_numbers
WHERE uid IS NOT NULL AND height_cm IS NOT NULL AND ts::DATE BETWEEN '2025-04-15' AND '2025-05-14'
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC) = 1
