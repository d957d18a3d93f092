-- uses: age_tag_daily, gender_tag_daily, recent_actions
SELECT campaign, uid, age_band, count(*) FILTER (action IN ('cart', 'favorite')) AS interests,
       max(ts_ms) FILTER (action IN ('cart', 'favorite')) AS last_interest_ms
FROM recent_actions
JOIN age_tag_daily USING (uid)
JOIN gender_tag_daily USING (uid)
JOIN (VALUES
    ('beauty', 'female', ['18-24', '25-29', '30-34'], '个护化妆'),
    ('phones', 'male', ['18-24', '25-29'], '手机'),
    ('kitchen', 'home', ['35-39', '40-49', '50+'], '厨具')
) AS campaigns(campaign, gender, bands, category) USING (gender, category)
WHERE list_contains(bands, age_band)
GROUP BY campaign, uid, age_band
HAVING interests > 0 AND NOT bool_or(action = 'purchase')
