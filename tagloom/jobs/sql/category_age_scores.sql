-- uses: recent_scored_lines
SELECT uid, count(*) AS line_count, first(b1_name ORDER BY alike DESC, b1_name) AS top_category,
       avg(b1name_18_24) AS b1name_18_24, avg(b1name_25_29) AS b1name_25_29,
       avg(b1name_30_34) AS b1name_30_34, avg(b1name_35_39) AS b1name_35_39,
       avg(b1name_40_49) AS b1name_40_49, avg(b1name_50) AS b1name_50
FROM (SELECT *, count(*) OVER (PARTITION BY uid, b1_name) AS alike FROM recent_scored_lines)
WHERE b1_name <> ''
GROUP BY uid
