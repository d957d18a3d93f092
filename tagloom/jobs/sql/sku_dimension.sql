SELECT sku_info.id AS skuid, spu_id AS spuid, category3_id AS c3id, tm_name AS tname
FROM sku_info
JOIN spu_info ON spu_info.id = spu_id
JOIN base_trademark ON base_trademark.id = tm_id
