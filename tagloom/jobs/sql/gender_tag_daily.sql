-- uses: gender_tags_by_date
SELECT * EXCLUDE (run_date) FROM gender_tags_by_date WHERE run_date = '2025-05-15'
