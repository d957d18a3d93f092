-- uses: user_profile_table
SELECT coalesce(a, 'all') AS age_band, coalesce(g, 'all') AS gender,
       coalesce(c, 'all') AS constellation, count(*) AS users,
       avg(height_cm) AS mean_height_cm, avg(weight_kg) AS mean_weight_kg
FROM (
    SELECT coalesce(age_band, 'unknown') AS a, coalesce(gender, 'unknown') AS g,
           constellation AS c, height_cm, weight_kg
    FROM user_profile_table
)
GROUP BY CUBE (a, g, c)
HAVING users > 0
