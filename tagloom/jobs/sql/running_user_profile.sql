-- uses: device_events
SELECT seq, uid, count(*) OVER so_far AS pv,
       coalesce(array_to_string(list_sort(list_distinct(list(os) OVER so_far)), ','), '') AS os,
       coalesce(array_to_string(list_sort(list_distinct(list(ch) OVER so_far)), ','), '') AS ch,
       coalesce(array_to_string(list_sort(list_distinct(list(md) OVER so_far)), ','), '') AS md,
       coalesce(array_to_string(list_sort(list_distinct(list(ba) OVER so_far)), ','), '') AS ba,
       count(DISTINCT search_item) OVER so_far AS search_terms
FROM device_events
WINDOW so_far AS (PARTITION BY uid ORDER BY seq)
