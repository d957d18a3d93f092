-- uses: possible_tags
SELECT * EXCLUDE (sup_ts) FROM possible_tags WHERE abs(ts - sup_ts) <= 1800000
