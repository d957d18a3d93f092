-- uses: action_cleaning, user_current_state
WITH bought AS (
    SELECT DISTINCT uid, age_group, category
    FROM action_cleaning JOIN user_current_state USING (uid)
    WHERE status = 'ok' AND action = 'purchase' AND category IS NOT NULL AND age_group IS NOT NULL
), shares AS (
    SELECT DISTINCT age_group, category,
           count(*) OVER (PARTITION BY age_group, category) AS buyers,
           buyers / count(DISTINCT uid) OVER (PARTITION BY age_group) AS segment_share,
           count(*) OVER (PARTITION BY category) / count(DISTINCT uid) OVER () AS overall_share
    FROM bought
)
SELECT *, 100 * segment_share / overall_share AS affinity_index FROM shares
