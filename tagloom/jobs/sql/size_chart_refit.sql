-- uses: height_tag_daily
SELECT kind, size_label, count(*) AS users, median(height_cm::DOUBLE) AS median_cm,
       min(height_cm) AS min_cm, max(height_cm) AS max_cm
FROM (
    SELECT DISTINCT uid, kind, height_cm,
           translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS size_label
    FROM body_measurements JOIN height_tag_daily USING (uid)
    WHERE method = 'priority' AND kind IN ('clothing_size', 'shoe_size')
)
WHERE size_label <> ''
GROUP BY kind, size_label
