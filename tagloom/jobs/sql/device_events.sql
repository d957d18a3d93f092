-- uses: log_messages
SELECT min(seq) AS seq, uid, ts, os, ch, md, ba, search_item
FROM (
    SELECT seq, coalesce(texts['common.uid'], '-1') AS uid, ts,
           split_part(texts['common.os'], ' ', 1) AS os, texts['common.ch'] AS ch,
           texts['common.md'] AS md, texts['common.ba'] AS ba,
           CASE WHEN texts['page.item_type'] = 'keyword' THEN texts['page.item'] END AS search_item,
           list_sort([[e.key, e.value ->> '$']
                      FOR e IN map_entries((doc -> '$.common')::MAP(VARCHAR, JSON))
                      IF (e.value ->> '$') IS NOT NULL
                         AND e.key NOT IN ('os', 'sid', 'mid', 'is_new')]) AS device_info
    FROM log_messages
    WHERE texts['common.os'] IS NOT NULL
)
WHERE uid <> ''
GROUP BY uid, ts, os, ch, md, ba, search_item, device_info
