WITH windows AS (
    SELECT uid, (floor(epoch_us(ts) / 120000000)::BIGINT + 1) * 120000 AS window_end,
           count(DISTINCT action_id) AS actions
    FROM user_actions
    WHERE uid IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.uid, w.window_end, w.actions, coalesce(p.actions, 0) AS previous_actions
FROM windows w LEFT JOIN windows p ON p.uid = w.uid AND p.window_end = w.window_end - 120000
WHERE w.actions >= 20 AND w.actions > 5 * previous_actions
