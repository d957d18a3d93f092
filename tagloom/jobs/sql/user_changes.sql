-- User records and user deletes together.
-- uses: change_messages, user_records
SELECT *, false AS deleted FROM user_records
UNION ALL BY NAME
SELECT seq, longs['before.id'] AS id, ts_ms, true AS deleted
FROM change_messages
WHERE table_name = 'user_info' AND op = 'd' AND NOT has_after AND longs['before.id'] IS NOT NULL
