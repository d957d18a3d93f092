-- uses: rated_orders
SELECT seq, product_id, product_name, o.price::DOUBLE AS price, o.rate::DOUBLE AS rate,
       round(o.price * o.rate, 2)::DOUBLE AS adjusted_price,
       concat_ws(',', product_id, product_name, round(o.price, 2), round(o.rate, 2),
                 round(o.price * o.rate, 2)) AS line
FROM rated_orders o
