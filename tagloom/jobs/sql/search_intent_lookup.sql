-- uses: category_dimension
SELECT b3name AS term, id AS c3id, b1name AS b1_category,
       (SELECT search_category FROM category_compare_dic d
        WHERE category_name = b1name AND b1name <> '' ORDER BY d.id LIMIT 1) AS search_category
FROM category_dimension
WHERE b3name <> ''
QUALIFY id = max(id) OVER (PARTITION BY b3name)
