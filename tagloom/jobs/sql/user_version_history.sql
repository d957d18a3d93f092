-- uses: user_changes
WITH turns AS (
    SELECT * FROM user_changes
    WINDOW history AS (PARTITION BY id ORDER BY ts_ms, seq)
    QUALIFY deleted OR lag(deleted, 1, true) OVER history
         OR birthday IS DISTINCT FROM lag(birthday) OVER history
         OR gender IS DISTINCT FROM lag(gender) OVER history
)
SELECT seq, id AS uid, birthday, gender, ts_ms AS valid_from,
       lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS valid_to
FROM turns
QUALIFY NOT deleted
