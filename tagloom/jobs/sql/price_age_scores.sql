-- uses: recent_scored_lines
SELECT uid, count(*) FILTER (coalesce(total_amount, 0) < 1000) AS low_lines,
       count(*) FILTER (total_amount > 1000 AND total_amount < 4000) AS mid_lines,
       count(*) FILTER (total_amount = 1000 OR total_amount >= 4000) AS high_lines,
       avg(amount_18_24) AS amount_18_24, avg(amount_25_29) AS amount_25_29,
       avg(amount_30_34) AS amount_30_34, avg(amount_35_39) AS amount_35_39,
       avg(amount_40_49) AS amount_40_49, avg(amount_50) AS amount_50
FROM recent_scored_lines
GROUP BY uid
