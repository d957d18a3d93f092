-- uses: user_band_scores
WITH totals AS (
    SELECT uid, band_number, band, sum(score) AS total,
           max(total) OVER (PARTITION BY uid) AS highest
    FROM user_band_scores
    GROUP BY uid, band_number, band
), evidence AS (
    SELECT uid, (count(DISTINCT dimension) FILTER (score > 0))::INTEGER AS dimensions
    FROM user_band_scores
    GROUP BY uid
)
SELECT uid, dimensions,
       max(total) FILTER (band_number = 1) AS total_18_24,
       max(total) FILTER (band_number = 2) AS total_25_29,
       max(total) FILTER (band_number = 3) AS total_30_34,
       max(total) FILTER (band_number = 4) AS total_35_39,
       max(total) FILTER (band_number = 5) AS total_40_49,
       max(total) FILTER (band_number = 6) AS total_50,
       arg_min(band, band_number) FILTER (dimensions > 0 AND highest - total <= 1e-9) AS band
FROM totals JOIN evidence USING (uid)
GROUP BY uid, dimensions
