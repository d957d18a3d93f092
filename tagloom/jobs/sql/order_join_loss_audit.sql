-- uses: order_records, order_detail_records, order_detail_pairs
WITH latest_details AS (
    SELECT order_id, detail_id, split_total_amount,
           NOT EXISTS (SELECT 1 FROM order_detail_pairs p
                       WHERE p.order_id = d.order_id AND p.detail_id = d.detail_id) AS lost
    FROM order_detail_records d
    WHERE detail_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, detail_id ORDER BY ts_ms DESC, seq DESC) = 1
), audited AS (
    SELECT order_id, count(detail_id) AS details, count(*) FILTER (lost) AS lost_details,
           coalesce(sum(split_total_amount) FILTER (lost), 0)::DECIMAL(26, 2) AS lost_amount
    FROM (SELECT order_id FROM order_records UNION SELECT order_id FROM order_detail_records)
    LEFT JOIN latest_details USING (order_id)
    GROUP BY order_id
)
SELECT * FROM (
    SELECT order_id,
           CASE WHEN order_id NOT IN (SELECT order_id FROM order_records) THEN 'no_order'
                WHEN details = 0 THEN 'no_details'
                WHEN lost_details > 0 THEN 'too_far' END AS reason,
           details, lost_details, lost_amount
    FROM audited
) WHERE reason IS NOT NULL
