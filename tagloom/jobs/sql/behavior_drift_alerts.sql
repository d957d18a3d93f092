WITH counted AS (
    SELECT DISTINCT action_id, action, ts::DATE AS day
    FROM user_actions
    WHERE action IS NOT NULL AND ts IS NOT NULL
), calendar AS (
    SELECT action,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM counted))::DATE
               AS day
    FROM (SELECT DISTINCT action FROM counted)
), compared AS (
    SELECT action, day, count(action_id) AS actions,
           CASE WHEN count(*) OVER week = 7 THEN avg(actions) OVER week END AS baseline,
           CASE WHEN count(*) OVER week = 7 THEN stddev_pop(actions) OVER week END AS spread
    FROM calendar LEFT JOIN counted USING (action, day)
    GROUP BY action, day
    WINDOW week AS (PARTITION BY action ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, (actions - baseline) / nullif(spread, 0) AS z,
       coalesce(abs(actions - baseline) > 3 * spread + 1e-9, false) AS alert
FROM compared
