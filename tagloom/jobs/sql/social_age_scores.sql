-- uses: recent_actions
SELECT uid, count(*) FILTER (action = 'review') AS reviews,
       count(*) FILTER (action = 'share') AS shares,
       avg(0.1 * coefficients[1]) AS social_18_24, avg(0.1 * coefficients[2]) AS social_25_29,
       avg(0.1 * coefficients[3]) AS social_30_34, avg(0.1 * coefficients[4]) AS social_35_39,
       avg(0.1 * coefficients[5]) AS social_40_49, avg(0.1 * coefficients[6]) AS social_50
FROM recent_actions
JOIN (VALUES
    ('review', [0.4, 0.6, 0.7, 0.7, 0.6, 0.4]), ('share', [0.9, 0.7, 0.5, 0.3, 0.2, 0.1])
) AS model(action, coefficients) USING (action)
GROUP BY uid
