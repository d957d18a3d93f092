-- The events of known users in the lookback of 2025-05-15.
-- uses: device_events
SELECT * FROM (
    SELECT * REPLACE (try_cast(regexp_extract(uid, '^-?\d+$') AS BIGINT) AS uid) FROM device_events
) WHERE uid <> -1 AND epoch_ms(ts)::DATE BETWEEN '2025-04-15' AND '2025-05-14'
