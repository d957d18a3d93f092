-- uses: recent_scored_lines
SELECT uid, count(*) AS line_count,
       first(pay_time_slot ORDER BY alike DESC, create_time % 86400000) AS top_slot,
       avg(pay_time_18_24) AS pay_time_18_24, avg(pay_time_25_29) AS pay_time_25_29,
       avg(pay_time_30_34) AS pay_time_30_34, avg(pay_time_35_39) AS pay_time_35_39,
       avg(pay_time_40_49) AS pay_time_40_49, avg(pay_time_50) AS pay_time_50
FROM (SELECT *, count(*) OVER (PARTITION BY uid, pay_time_slot) AS alike FROM recent_scored_lines)
GROUP BY uid
