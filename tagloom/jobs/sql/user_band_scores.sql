-- One row per user, dimension and age band, with the weighted score.
-- uses: device_age_scores, search_age_scores, time_slot_age_scores
-- uses: price_age_scores, brand_age_scores, category_age_scores, age_groups
SELECT uid, dimension, band_number, age_group AS band, coalesce(scores[band_number], 0) AS score
FROM (
    SELECT uid, 'device' AS dimension, [*COLUMNS('_\d+$')] AS scores FROM device_age_scores
    UNION ALL SELECT uid, 'search', [*COLUMNS('_\d+$')] FROM search_age_scores
    UNION ALL SELECT uid, 'time', [*COLUMNS('_\d+$')] FROM time_slot_age_scores
    UNION ALL SELECT uid, 'price', [*COLUMNS('_\d+$')] FROM price_age_scores
    UNION ALL SELECT uid, 'brand', [*COLUMNS('_\d+$')] FROM brand_age_scores
    UNION ALL SELECT uid, 'category', [*COLUMNS('_\d+$')] FROM category_age_scores
) JOIN age_groups ON band_number IS NOT NULL
