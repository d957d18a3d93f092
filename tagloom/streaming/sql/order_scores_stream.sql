-- A run that takes the whole feed in one micro-batch drops nothing as late.
-- uses: order_scores_backfill
SELECT * FROM order_scores_backfill
