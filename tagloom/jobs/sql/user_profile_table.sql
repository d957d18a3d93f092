-- uses: user_current_state, age_tag_daily, gender_tag_daily
-- uses: weight_tag_daily, height_tag_daily, zodiac_tag_daily
SELECT uid, age_band, basis AS age_basis, g.gender, u.gender AS declared_gender, weight_kg,
       height_cm, constellation
FROM user_current_state u
JOIN age_tag_daily USING (uid)
JOIN zodiac_tag_daily USING (uid)
LEFT JOIN gender_tag_daily g USING (uid)
LEFT JOIN weight_tag_daily USING (uid)
LEFT JOIN height_tag_daily USING (uid)
