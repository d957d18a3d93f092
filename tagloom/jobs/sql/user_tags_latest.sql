-- uses: possible_tags, user_current_state
SELECT * EXCLUDE (sup_ts)
FROM possible_tags
WHERE user_id IN (SELECT uid FROM user_current_state)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, user_seq DESC, sup_ts DESC, sup_seq DESC
) = 1
