-- uses: user_records, user_sup_records, user_tags_backfill
SELECT coalesce(id, s.uid) AS uid, count(DISTINCT u.seq) AS main_records,
       count(DISTINCT s.seq) AS sup_records,
       CASE WHEN sup_records = 0 THEN 'no_sup' WHEN main_records = 0 THEN 'no_user'
            ELSE 'too_far' END AS reason,
       min(abs(u.ts_ms - s.ts_ms)) AS nearest_gap_ms
FROM user_records u FULL JOIN user_sup_records s ON id = s.uid
WHERE coalesce(id, s.uid) NOT IN (SELECT user_id FROM user_tags_backfill)
GROUP BY 1
