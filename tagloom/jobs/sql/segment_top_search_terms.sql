-- uses: device_events, user_current_state
SELECT age_group,
       row_number() OVER (PARTITION BY age_group ORDER BY users DESC, searches DESC, term)::INTEGER
           AS place,
       term, users, searches
FROM (
    SELECT age_group, search_item AS term, count(DISTINCT u.uid) AS users, count(*) AS searches
    FROM device_events e
    JOIN user_current_state u ON u.uid = try_cast(regexp_extract(e.uid, '^-?\d+$') AS BIGINT)
    WHERE search_item <> '' AND u.uid <> -1 AND age_group IS NOT NULL
    GROUP BY age_group, term
)
QUALIFY place <= 10
