WITH checked AS (
    SELECT action_id, uid, action, category, ts, count(*) AS copies,
           CASE WHEN uid IS NULL OR ts IS NULL THEN 'incomplete'
                WHEN action IN ('view', 'cart', 'favorite', 'purchase', 'review', 'share') THEN 'ok'
                ELSE 'unknown_action' END AS form
    FROM user_actions
    GROUP BY action_id, uid, action, category, ts
)
SELECT action_id, uid, action, category, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, copies,
       CASE WHEN form = 'ok'
                 AND count(*) OVER (PARTITION BY uid, form, date_trunc('minute', ts)) > 20
            THEN 'burst' ELSE form END AS status
FROM checked
