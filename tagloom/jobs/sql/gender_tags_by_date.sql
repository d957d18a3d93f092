-- The gender scores and tag of every user on every run date from 2025-04-02 to 2025-05-16.
-- uses: action_cleaning
WITH affinities AS (
    SELECT * FROM base_category1 QUALIFY id = min(id) OVER (PARTITION BY name)
), pointed AS (
    SELECT uid, action, category, affinity, epoch_ms(ts_ms)::DATE AS day,
           weight * CASE action WHEN 'purchase' THEN 0.5 WHEN 'view' THEN 0.2 ELSE 0.3 END AS points
    FROM action_cleaning LEFT JOIN affinities ON name = category
    WHERE status = 'ok' AND action IN ('purchase', 'cart', 'favorite', 'view')
), scores AS (
    SELECT run::DATE AS run_date, uid,
           coalesce(sum(points) FILTER (affinity = 'female'), 0)::DECIMAL(20, 4) AS female_score,
           coalesce(sum(points) FILTER (affinity = 'male'), 0)::DECIMAL(20, 4) AS male_score,
           coalesce(sum(points) FILTER (affinity = 'family'), 0)::DECIMAL(20, 4) AS family_score,
           count(DISTINCT category) FILTER (action = 'purchase') AS categories_bought,
           0.1 * (female_score + male_score + family_score) AS tenth
    FROM generate_series(DATE '2025-04-02', DATE '2025-05-16', INTERVAL 1 DAY) AS runs(run)
    JOIN pointed ON day BETWEEN run::DATE - 30 AND run::DATE - 1
    GROUP BY 1, 2
)
SELECT * EXCLUDE (tenth),
       CASE WHEN tenth <= 0 THEN NULL
            WHEN male_score - female_score > tenth THEN 'male'
            WHEN female_score - male_score > tenth THEN 'female'
            WHEN categories_bought >= 2 AND female_score <= tenth THEN 'home' END AS gender
FROM scores
