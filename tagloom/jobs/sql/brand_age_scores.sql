-- uses: recent_scored_lines
SELECT uid, count(*) AS line_count, first(tname ORDER BY alike DESC, tname) AS top_brand,
       avg(tname_18_24) AS tname_18_24, avg(tname_25_29) AS tname_25_29,
       avg(tname_30_34) AS tname_30_34, avg(tname_35_39) AS tname_35_39,
       avg(tname_40_49) AS tname_40_49, avg(tname_50) AS tname_50
FROM (SELECT *, count(*) OVER (PARTITION BY uid, tname) AS alike FROM recent_scored_lines)
WHERE tname <> ''
GROUP BY uid
