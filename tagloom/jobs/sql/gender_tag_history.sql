-- uses: gender_tags_by_date
SELECT uid, min(run_date) AS first_date, max(run_date) AS last_date, gender,
       count(*)::INTEGER AS days
FROM (
    SELECT *, run_date - row_number() OVER (PARTITION BY uid, gender ORDER BY run_date)::INT AS run
    FROM gender_tags_by_date
    WHERE gender IS NOT NULL
)
GROUP BY uid, gender, run
