-- uses: user_current_state, age_band_inference
SELECT uid, coalesce(age_group, band) AS age_band,
       CASE WHEN age_group IS NOT NULL THEN 'birthday' WHEN band IS NOT NULL THEN 'inferred'
            ELSE 'none' END AS basis
FROM user_current_state LEFT JOIN age_band_inference USING (uid)
