-- uses: device_events, term_scores, age_scores
WITH windows AS (
    SELECT uid, ts - (ts % 120000 + 120000) % 120000 + 120000 AS window_end,
           sum(count(*)) OVER (PARTITION BY uid ORDER BY window_end)::BIGINT AS pv
    FROM device_events
    GROUP BY uid, window_end
), sightings AS (
    SELECT uid, attribute, value, min(ts) AS since
    FROM (UNPIVOT device_events ON os, ch, md, ba, search_item INTO NAME attribute VALUE value)
    GROUP BY ALL
), profiles AS (
    SELECT uid, window_end, pv,
           string_agg(value, ',' ORDER BY value) FILTER (attribute = 'os') AS os,
           coalesce(string_agg(value, ',' ORDER BY value) FILTER (attribute = 'ch'), '') AS ch,
           coalesce(string_agg(value, ',' ORDER BY value) FILTER (attribute = 'md'), '') AS md,
           coalesce(string_agg(value, ',' ORDER BY value) FILTER (attribute = 'ba'), '') AS ba,
           coalesce(string_agg(value, ',' ORDER BY value) FILTER (attribute = 'search_item'), '')
               AS search_item,
           first(value ORDER BY value <> 'iOS', value) FILTER (attribute = 'os') AS judge_os,
           string_agg(DISTINCT b1_category, ',' ORDER BY b1_category) AS b1_category,
           string_agg(DISTINCT search_category, ',' ORDER BY search_category) AS search_category,
           coalesce(avg(scores[1]), 0) AS search_18_24,
           coalesce(avg(scores[2]), 0) AS search_25_29,
           coalesce(avg(scores[3]), 0) AS search_30_34,
           coalesce(avg(scores[4]), 0) AS search_35_39,
           coalesce(avg(scores[5]), 0) AS search_40_49,
           coalesce(avg(scores[6]), 0) AS search_50
    FROM windows
    JOIN sightings USING (uid)
    LEFT JOIN term_scores ON term = CASE WHEN attribute = 'search_item' THEN value END
    WHERE since < window_end
    GROUP BY uid, window_end, pv
)
SELECT uid, window_end, pv, os, ch, md, ba, search_item, judge_os, b1_category, search_category,
       scores[1] AS device_18_24, scores[2] AS device_25_29, scores[3] AS device_30_34,
       scores[4] AS device_35_39, scores[5] AS device_40_49, scores[6] AS device_50,
       search_18_24, search_25_29, search_30_34, search_35_39, search_40_49, search_50
FROM profiles LEFT JOIN age_scores ON dimension = 'device' AND feature = judge_os
