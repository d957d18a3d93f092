"""Dimension tables for categories, the product catalogue, search intents and gender affinities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.functions.text import all_non_empty
from tagloom.operators.latest import get_first_per_key, get_latest_per_key


def flatten_categories(
    level1: DataFrame, level2: DataFrame, level3: DataFrame
) -> DataFrame:
    """Flatten the category hierarchy to one row per level-3 category, dropping orphans."""
    parents = level2.selectExpr("id AS category2_id", "name AS b2name", "category1_id")
    return (
        level3.selectExpr("id", "name AS b3name", "category2_id")
        .join(parents, "category2_id")
        .join(level1.selectExpr("id AS category1_id", "name AS b1name"), "category1_id")
        .select("id", "b3name", "b2name", "b1name")
    )


def flatten_skus(skus: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Add product, category and brand to each SKU, dropping SKUs that lack a product or brand."""
    return (
        skus.selectExpr("id AS skuid", "spu_id AS spuid")
        .join(
            products.selectExpr("id AS spuid", "category3_id AS c3id", "tm_id"), "spuid"
        )
        .join(brands.selectExpr("id AS tm_id", "tm_name AS tname"), "tm_id")
        .select("skuid", "spuid", "c3id", "tname")
    )


def build_search_intents(categories: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map each searchable category name to its top-level category and search intent.

    Deduplicates by name, keeping the highest id for categories and the lowest for dictionary entries.
    """
    terms = get_latest_per_key(
        categories.filter(all_non_empty("b3name")), ["b3name"], ["id"]
    )
    intents = get_first_per_key(
        dictionary.filter(all_non_empty("category_name")), ["category_name"], ["id"]
    )
    return (
        terms.selectExpr("b3name AS term", "id AS c3id", "b1name AS b1_category")
        .join(
            intents.withColumnRenamed("category_name", "b1_category"),
            "b1_category",
            "left",
        )
        .select("term", "c3id", "b1_category", "search_category")
    )


def build_category_affinities(level1: DataFrame) -> DataFrame:
    """Return gender affinity and weight per top-level ``category`` name, keeping the lowest id."""
    return get_first_per_key(level1, ["name"], ["id"]).selectExpr(
        "name AS category", "affinity", "weight"
    )


def with_product(order_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ``c3id`` and the brand ``tname`` to each order line, or null if its SKU is unmatched."""
    sku_lookup = skus.selectExpr("skuid AS sku_id", "c3id", "tname")
    return order_lines.join(sku_lookup, "sku_id", "left").selectExpr(
        *order_lines.columns, "c3id", "tname"
    )


def with_category(order_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the top-level category ``b1_name`` to each order line, or null if ``c3id`` is unmatched."""
    category_lookup = categories.selectExpr("id AS c3id", "b1name AS b1_name")
    return order_lines.join(category_lookup, "c3id", "left").selectExpr(
        *order_lines.columns, "b1_name"
    )


def with_intent(events: DataFrame, intents: DataFrame) -> DataFrame:
    """Add a ``found`` struct with the term, category and intent matching ``search_item``, or null."""
    intent_lookup = intents.selectExpr(
        "term AS search_item", "struct(term, b1_category, search_category) AS found"
    )
    return events.join(intent_lookup, "search_item", "left")


def find_lookup_misses(
    order_lines: DataFrame,
    events: DataFrame,
    skus: DataFrame,
    categories: DataFrame,
    intents: DataFrame,
) -> DataFrame:
    """Find unmatched SKUs, categories and search terms, with counts of affected rows and users."""
    line_misses = (
        order_lines.join(skus, expr("sku_id = skuid"), "left")
        .join(categories.selectExpr("id AS c3id"), "c3id", "left_anti")
        .filter("skuid IS NULL OR c3id IS NOT NULL")
        .selectExpr(
            "IF(skuid IS NULL, 'sku', 'category') AS lookup",
            "CAST(IF(skuid IS NULL, sku_id, c3id) AS STRING) AS missed",
            "uid",
        )
    )
    term_misses = (
        events.filter("search_item IS NOT NULL")
        .join(intents.selectExpr("term AS search_item"), "search_item", "left_anti")
        .selectExpr("'search_term' AS lookup", "search_item AS missed", "uid")
    )
    return (
        line_misses.unionByName(term_misses)
        .groupBy("lookup", "missed")
        .agg(expr("count(*) AS row_count"), expr("count(DISTINCT uid) AS users"))
    )
