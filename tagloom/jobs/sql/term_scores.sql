-- Every listed search term with its six scores; zeros if its intent has none.
-- uses: search_intent_lookup, age_scores
SELECT term, b1_category, search_category, coalesce(scores, [0, 0, 0, 0, 0, 0]) AS scores
FROM search_intent_lookup LEFT JOIN age_scores ON dimension = 'search' AND feature = search_category
