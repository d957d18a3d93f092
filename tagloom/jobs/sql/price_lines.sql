-- The valid order and rule lines of the price feed; number is the price or the rate.
SELECT seq, topic, fields[1] AS product_id, fields[2] AS product_name,
       try_cast(regexp_extract(fields[CASE topic WHEN 'order' THEN 3 ELSE 2 END],
                               '^ *-?\d{1,14}(\.\d{1,6})? *$') AS DECIMAL(20, 6)) AS number
FROM (
    SELECT *, string_split(value, CASE topic WHEN 'order' THEN ',' ELSE ':' END) AS fields
    FROM price_feed
    WHERE topic IN ('order', 'rule')
)
WHERE number IS NOT NULL
