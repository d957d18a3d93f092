SELECT c3.id, c3.name AS b3name, c2.name AS b2name, c1.name AS b1name
FROM base_category3 c3
JOIN base_category2 c2 ON c2.id = c3.category2_id
JOIN base_category1 c1 ON c1.id = c2.category1_id
