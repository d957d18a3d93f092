-- uses: user_current_state, age_band_inference
SELECT age_group AS actual, coalesce(band, 'unknown') AS inferred, count(*) AS users,
       users / sum(users) OVER (PARTITION BY actual) AS share_of_actual,
       users / sum(users) OVER (PARTITION BY inferred) AS share_of_inferred
FROM user_current_state LEFT JOIN age_band_inference USING (uid)
WHERE age_group <> 'under 18'
GROUP BY 1, 2
