-- uses: order_lines, sku_dimension, category_dimension, age_scores
WITH enriched AS (
    SELECT order_lines.*, c3id, tname, b1name AS b1_name,
           CASE WHEN coalesce(total_amount, 0) < 1000 THEN 'low'
                WHEN total_amount > 1000 AND total_amount < 4000 THEN 'mid'
                ELSE 'high' END AS price_band
    FROM order_lines
    LEFT JOIN sku_dimension ON skuid = sku_id
    LEFT JOIN category_dimension ON id = c3id
), scored AS (
    SELECT * EXCLUDE (price_band),
           (SELECT scores FROM age_scores
            WHERE dimension = 'time' AND feature = pay_time_slot) AS t,
           (SELECT scores FROM age_scores WHERE dimension = 'price' AND feature = price_band) AS p,
           (SELECT scores FROM age_scores
            WHERE dimension = 'brand' AND tname <> '' AND coalesce(feature, tname) = tname
            ORDER BY feature NULLS LAST LIMIT 1) AS b,
           (SELECT scores FROM age_scores
            WHERE dimension = 'category' AND b1_name <> '' AND coalesce(feature, b1_name) = b1_name
            ORDER BY feature NULLS LAST LIMIT 1) AS c
    FROM enriched
)
SELECT * EXCLUDE (t, p, b, c),
       t[1] AS pay_time_18_24, t[2] AS pay_time_25_29, t[3] AS pay_time_30_34,
       t[4] AS pay_time_35_39, t[5] AS pay_time_40_49, t[6] AS pay_time_50,
       p[1] AS amount_18_24, p[2] AS amount_25_29, p[3] AS amount_30_34,
       p[4] AS amount_35_39, p[5] AS amount_40_49, p[6] AS amount_50,
       b[1] AS tname_18_24, b[2] AS tname_25_29, b[3] AS tname_30_34,
       b[4] AS tname_35_39, b[5] AS tname_40_49, b[6] AS tname_50,
       c[1] AS b1name_18_24, c[2] AS b1name_25_29, c[3] AS b1name_30_34,
       c[4] AS b1name_35_39, c[5] AS b1name_40_49, c[6] AS b1name_50
FROM scored
