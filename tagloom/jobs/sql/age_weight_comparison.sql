-- uses: user_band_scores, age_band_inference
WITH totals AS (
    SELECT uid, band_number, band,
           sum(score * CASE dimension WHEN 'search' THEN 0.10 / 0.15
                                      WHEN 'device' THEN 0.05 / 0.10 ELSE 1 END) AS total,
           max(total) OVER (PARTITION BY uid) AS highest
    FROM user_band_scores
    GROUP BY uid, band_number, band
), designed AS (
    SELECT uid, arg_min(band, band_number) FILTER (highest > 0 AND highest - total <= 1e-9) AS band
    FROM totals
    GROUP BY uid
)
SELECT coalesce(r.band, 'unknown') AS running_band, coalesce(d.band, 'unknown') AS design_band,
       count(*) AS users, users / sum(users) OVER (PARTITION BY running_band) AS share
FROM age_band_inference r JOIN designed d USING (uid)
GROUP BY 1, 2
