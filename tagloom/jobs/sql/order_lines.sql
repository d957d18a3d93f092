-- uses: order_detail_pairs
WITH walked AS (
    SELECT unnest(list_reduce(
        list([{'o': order_seq, 'd': detail_seq, 'ts': ts_ms, 'created': create_time}]
             ORDER BY ts_ms, order_seq, detail_seq),
        lambda kept, pair: CASE
            WHEN pair[1].created > kept[-1].created OR pair[1].ts - kept[-1].ts >= 3600000
            THEN kept || pair ELSE kept END)) AS line
    FROM order_detail_pairs
    WHERE detail_id IS NOT NULL
    GROUP BY detail_id
)
SELECT pairs.*
FROM order_detail_pairs pairs JOIN walked ON order_seq = line.o AND detail_seq = line.d
