-- uses: recent_events, age_scores
SELECT uid, events, judge_os,
       scores[1] AS device_18_24, scores[2] AS device_25_29, scores[3] AS device_30_34,
       scores[4] AS device_35_39, scores[5] AS device_40_49, scores[6] AS device_50
FROM (
    SELECT uid, count(*) AS events, first(os ORDER BY os <> 'iOS', os) AS judge_os
    FROM recent_events GROUP BY uid
) LEFT JOIN age_scores ON dimension = 'device' AND feature = judge_os
