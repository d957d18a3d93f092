-- uses: order_scores_backfill, user_current_state, age_groups
WITH shown AS (
    SELECT * FROM (
        SELECT u.uid, age_group, unnest(['time', 'brand', 'category']) AS dimension,
               unnest([pay_time_slot, tname, b1_name]) AS feature
        FROM order_scores_backfill l
        JOIN user_current_state u ON u.uid = try_cast(regexp_extract(l.uid, '^-?\d+$') AS BIGINT)
        WHERE age_group <> 'under 18'
    ) WHERE feature <> ''
), rates AS (
    SELECT f.dimension, f.feature, g.age_group AS band,
           count(DISTINCT uid) FILTER (s.feature = f.feature) AS users,
           (users + 1) / (count(DISTINCT uid) + 2) AS rate
    FROM (SELECT DISTINCT dimension, feature FROM shown) f
    JOIN age_groups g ON band_number IS NOT NULL
    LEFT JOIN shown s ON s.dimension = f.dimension AND s.age_group = g.age_group
    GROUP BY 1, 2, 3
)
SELECT dimension, feature, band, users,
       rate / max(rate) OVER (PARTITION BY dimension, feature) AS coefficient
FROM rates
