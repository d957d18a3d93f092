-- Each visitor's last snapshot, without window_end, which in a stream depends on the clock.
-- uses: behavior_scores_backfill
SELECT * EXCLUDE (window_end) FROM behavior_scores_backfill
QUALIFY window_end = max(window_end) OVER (PARTITION BY uid)
