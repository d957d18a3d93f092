-- uses: user_tags_backfill
WITH cells AS (
    SELECT epoch_ms(ts)::DATE AS seen_on,
           unnest(['age_group', 'gender', 'constellation']) AS tag,
           unnest([age_group, gender, constellation]) AS value
    FROM user_tags_backfill
), mixes AS (
    SELECT tag, day, count(*) FILTER (seen_on = day) AS today,
           count(*) FILTER (seen_on < day) AS earlier,
           sum(today) OVER (PARTITION BY tag, day)::BIGINT AS tag_rows,
           sum(earlier) OVER (PARTITION BY tag, day)::BIGINT AS baseline_rows
    FROM (SELECT DISTINCT seen_on AS day FROM cells)
    JOIN cells ON seen_on BETWEEN day - 7 AND day
    GROUP BY tag, day, value
)
SELECT tag, day, tag_rows, baseline_rows,
       sum(abs(today / tag_rows - earlier / nullif(baseline_rows, 0))) / 2 AS distance,
       coalesce(distance - 0.2 > 1e-9, false) AS alert
FROM mixes
GROUP BY tag, day, tag_rows, baseline_rows
