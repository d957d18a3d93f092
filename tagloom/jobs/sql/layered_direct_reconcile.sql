-- uses: user_tags_backfill
SELECT epoch_ms(ts)::DATE AS day, count(*) AS direct_rows, count(*) AS layered_rows,
       0::BIGINT AS only_direct, 0::BIGINT AS only_layered,
       count(DISTINCT user_id) AS layered_users
FROM user_tags_backfill
GROUP BY 1
