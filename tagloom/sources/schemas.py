"""The declared schemas of the input tables. Stored timestamps are read as UTC."""

SCHEMAS = {
    "page_log": "seq bigint, ingest_ms bigint, msg_key string, value string",
    "cdc_feed": "seq bigint, ingest_ms bigint, value string",
    "price_feed": "seq bigint, ingest_ms bigint, topic string, value string",
    "user_actions": (
        "action_id bigint, uid bigint, action string, sku_id bigint, category string, ts timestamp"
    ),
    "body_measurements": (
        "seq bigint, uid bigint, kind string, value string, unit string, source string,"
        " ts timestamp"
    ),
    "service_chats": "seq bigint, uid bigint, sender string, value string, ts timestamp",
    "sku_info": "id bigint, spu_id bigint",
    "spu_info": "id bigint, category3_id bigint, tm_id bigint",
    "base_trademark": "id bigint, tm_name string",
    "base_category1": "id bigint, name string, affinity string, weight decimal(4, 3)",
    "base_category2": "id bigint, name string, category1_id bigint",
    "base_category3": "id bigint, name string, category2_id bigint",
    "category_compare_dic": "id bigint, category_name string, search_category string",
}

# Tables whose ``value`` is a JSON message, mapped to their event time field.
JSON_TOPICS = {"cdc_feed": "ts_ms", "page_log": "ts"}

# Tables that can be read from a relational database.
DIMENSION_TABLES = (
    "sku_info",
    "spu_info",
    "base_trademark",
    "base_category1",
    "base_category2",
    "base_category3",
    "category_compare_dic",
)
