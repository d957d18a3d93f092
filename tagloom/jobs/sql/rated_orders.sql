-- Each valid order with the exact rate in force when it arrived.
-- uses: price_lines
SELECT o.seq, o.product_id, o.product_name, o.number AS price, coalesce(r.number, 1) AS rate
FROM price_lines o
ASOF LEFT JOIN (SELECT * FROM price_lines WHERE topic = 'rule') r
       ON r.product_id = o.product_id AND r.seq < o.seq
WHERE o.topic = 'order'
