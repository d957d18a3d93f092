-- uses: order_lines, sku_dimension, category_dimension, device_events, search_intent_lookup
SELECT lookup, missed, count(*) AS row_count, count(DISTINCT uid) AS users
FROM (
    SELECT 'sku' AS lookup, sku_id::VARCHAR AS missed, uid
    FROM order_lines ANTI JOIN sku_dimension ON skuid = sku_id
    UNION ALL
    SELECT 'category', c3id::VARCHAR, uid
    FROM order_lines JOIN sku_dimension ON skuid = sku_id ANTI JOIN category_dimension ON id = c3id
    WHERE c3id IS NOT NULL
    UNION ALL
    SELECT 'search_term', search_item, uid
    FROM device_events ANTI JOIN search_intent_lookup ON term = search_item
    WHERE search_item IS NOT NULL
)
GROUP BY lookup, missed
