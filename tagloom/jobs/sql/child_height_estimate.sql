-- uses: measured_numbers
SELECT uid, floor(number)::INTEGER AS child_age,
       [67, 81, 91, 99, 106, 113, 120, 126, 132, 137, 143, 149, 155][child_age + 1] AS height_cm,
       seq
FROM measured_numbers
WHERE kind = 'child_age' AND ts IS NOT NULL AND number >= 0 AND number < 13
  AND uid IN (SELECT uid FROM user_actions WHERE action = 'purchase' AND category = '母婴')
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC) = 1
