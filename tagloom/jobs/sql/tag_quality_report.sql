-- uses: user_tags_backfill, zodiac_spans
WITH cells AS (
    SELECT 'age' AS tag, user_id, ts, age::VARCHAR AS value, age >= 18 AS valid
    FROM user_tags_backfill
    UNION ALL
    SELECT 'gender', user_id, ts, gender, gender IN ('M', 'F', 'home') FROM user_tags_backfill
    UNION ALL
    SELECT 'height_cm', user_id, ts, height_cm::VARCHAR, height_cm BETWEEN 100 AND 250
    FROM user_tags_backfill
    UNION ALL
    SELECT 'weight_kg', user_id, ts, weight_kg::VARCHAR, weight_kg BETWEEN 30 AND 200
    FROM user_tags_backfill
    UNION ALL
    SELECT 'constellation', user_id, ts, constellation,
           constellation IN (SELECT sign FROM zodiac_spans)
    FROM user_tags_backfill
), counted AS (
    SELECT *, count(DISTINCT value) OVER (PARTITION BY tag, user_id) AS variants FROM cells
)
SELECT tag, count(user_id) AS total, count(user_id) - count(value) AS missing,
       count(*) FILTER (NOT valid) AS invalid,
       count(value) - count(DISTINCT (user_id, ts, value)) FILTER (value IS NOT NULL) AS duplicates,
       count(DISTINCT user_id) FILTER (variants > 1) AS conflicting_users
FROM unnest(['age', 'gender', 'height_cm', 'weight_kg', 'constellation']) AS tags(tag)
LEFT JOIN counted USING (tag)
GROUP BY tag
