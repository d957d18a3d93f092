-- The scored order lines of known users in the lookback of 2025-05-15.
-- uses: order_scores_backfill
SELECT * FROM (
    SELECT * REPLACE (try_cast(regexp_extract(uid, '^-?\d+$') AS BIGINT) AS uid)
    FROM order_scores_backfill
) WHERE uid <> -1 AND epoch_ms(create_time)::DATE BETWEEN '2025-04-15' AND '2025-05-14'
