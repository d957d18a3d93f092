-- uses: gender_tags_by_date
SELECT uid,
       CASE WHEN old_gender IS NULL THEN 'added' WHEN new_gender IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_gender, new_gender
FROM (
    SELECT uid, max(gender) FILTER (run_date = '2025-05-14') AS old_gender,
           max(gender) FILTER (run_date = '2025-05-15') AS new_gender
    FROM gender_tags_by_date
    GROUP BY uid
)
WHERE old_gender IS DISTINCT FROM new_gender
