-- The age groups with their first and last ages. Adult bands are numbered from 1.
SELECT * FROM (VALUES
    (NULL, 'under 18', -1000000, 17), (1, '18-24', 18, 24), (2, '25-29', 25, 29),
    (3, '30-34', 30, 34), (4, '35-39', 35, 39), (5, '40-49', 40, 49), (6, '50+', 50, 1000000)
) AS groups(band_number, age_group, first_age, last_age)
