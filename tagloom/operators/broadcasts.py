"""Size-checked broadcast hints. Larger inputs use a shuffle join and rely on AQE to handle skew."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tagloom.session import materialize
from tagloom.sources.files import size_in_bytes

MAX_BROADCAST_BYTES = 32 << 20
TINY_FILE_BYTES = 256 << 10


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and hint a broadcast join if they fit, otherwise a sort-merge join."""
    rows = materialize(rows)
    return (
        broadcast(rows)
        if _estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES
        else rows.hint("merge")
    )


def make_dimension_lookup(
    dimension: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Materialize a dimension once for reuse across many small joins.

    Returns a function that takes a single-column DataFrame of join keys and returns the lookup
    table to join. A dimension too large to broadcast is first filtered to those keys, which avoids
    shuffling it.
    """
    dimension = materialize(dimension)
    if _estimate_size_bytes(dimension) <= MAX_BROADCAST_BYTES:
        return lambda _: broadcast(dimension)

    def filter_dimension(keys_df: DataFrame) -> DataFrame:
        distinct_keys_df = broadcast_if_small(keys_df.toDF(key).distinct())
        return broadcast_if_small(dimension.join(distinct_keys_df, key, "left_semi"))

    return filter_dimension


def as_lookup(dimension: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but skip the Spark job if the input files are tiny.

    The dimension must have no more rows than its largest source table, as when it is denormalized
    by joining on unique IDs. Spark cannot infer that bound and would estimate the size as the
    product of the table sizes.
    """
    total_bytes = 0
    for path in dimension.inputFiles():
        total_bytes += size_in_bytes(
            dimension.sparkSession, unquote(path), stop_above=TINY_FILE_BYTES
        )
        if total_bytes > TINY_FILE_BYTES:
            break
    return (
        broadcast(dimension)
        if 0 < total_bytes <= TINY_FILE_BYTES
        else broadcast_if_small(dimension)
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
