-- What each birthday that occurs implies in 2025.
-- uses: user_records, age_groups, zodiac_spans
WITH dates AS (
    SELECT DISTINCT birthday, epoch_ms(birthday)::DATE AS birth_date,
           (2025 - year(birth_date))::INTEGER AS age
    FROM user_records
)
SELECT birthday, birth_date, age, age_group, sign
FROM dates
JOIN age_groups ON age BETWEEN first_age AND last_age
JOIN zodiac_spans ON month(birth_date) * 100 + day(birth_date) BETWEEN first_day AND last_day
