-- The clean actions in the lookback of 2025-05-15.
-- uses: action_cleaning
SELECT * FROM action_cleaning
WHERE status = 'ok' AND epoch_ms(ts_ms)::DATE BETWEEN '2025-04-15' AND '2025-05-14'
