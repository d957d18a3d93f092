-- uses: user_current_state, gender_tag_daily
SELECT CASE u.gender WHEN 'F' THEN 'female' WHEN 'M' THEN 'male' ELSE 'unknown' END AS declared,
       coalesce(t.gender, 'unknown') AS inferred, count(*) AS users,
       users / sum(users) OVER (PARTITION BY declared) AS share_of_declared,
       users / sum(users) OVER (PARTITION BY inferred) AS share_of_inferred
FROM user_current_state u LEFT JOIN gender_tag_daily t USING (uid)
GROUP BY 1, 2
