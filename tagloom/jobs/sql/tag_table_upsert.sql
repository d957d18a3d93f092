-- uses: user_tags_backfill
SELECT user_id, * EXCLUDE (user_id)
FROM user_tags_backfill
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, user_seq DESC, sup_seq DESC) = 1
