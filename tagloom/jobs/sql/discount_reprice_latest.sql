-- uses: price_lines, rated_orders
SELECT product_id, coalesce(latest, 1)::DOUBLE AS rate, coalesce(rule_count, 0) AS rules,
       count(*) AS orders, sum(round(price * o.rate, 2))::DOUBLE AS charged_total,
       sum(round(price * coalesce(latest, 1), 2))::DOUBLE AS repriced_total,
       count(*) FILTER (round(price * o.rate, 2) <> round(price * coalesce(latest, 1), 2))
           AS changed_orders
FROM rated_orders o
LEFT JOIN (
    SELECT product_id, arg_max(number, seq) AS latest, count(*) AS rule_count
    FROM price_lines WHERE topic = 'rule' GROUP BY product_id
) USING (product_id)
GROUP BY product_id, latest, rule_count
