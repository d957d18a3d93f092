-- uses: recent_events, term_scores
SELECT uid, count(*) AS terms, count(term) AS found_terms,
       coalesce(avg(scores[1]), 0) AS search_18_24, coalesce(avg(scores[2]), 0) AS search_25_29,
       coalesce(avg(scores[3]), 0) AS search_30_34, coalesce(avg(scores[4]), 0) AS search_35_39,
       coalesce(avg(scores[5]), 0) AS search_40_49, coalesce(avg(scores[6]), 0) AS search_50
FROM (SELECT DISTINCT uid, search_item FROM recent_events WHERE search_item IS NOT NULL)
LEFT JOIN term_scores ON term = search_item
GROUP BY uid
