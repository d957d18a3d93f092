"""Feature vectors built from users' shopping actions."""

import math
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, unix_millis
from pyspark.sql.types import StructField, StructType

from tagloom.functions.times import time_slot
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.statistics import with_row_number

USERS_PER_TASK = 50_000

# Smoothing term added to each user's action count, so one action cannot imply a strong preference.
_PRIOR_ACTIONS = 5


def count_signals(actions: DataFrame, counted: Column | None = None) -> DataFrame:
    """Count distinct actions per user and ``signal`` (a category, action type or time slot).

    The row with a null signal holds the user's total. Only actions matching the ``counted``
    predicate are counted, but every user gets a total row.
    """
    distinct_actions = (
        actions.filter("uid IS NOT NULL")
        .select(
            "action_id",
            "uid",
            "category",
            "action",
            time_slot(unix_millis("ts")).alias("slot"),
            (lit(True) if counted is None else counted).alias("counted"),
        )
        .distinct()
    )
    signals = "array_compact(array('category=' || category, 'action=' || action, 'slot=' || slot))"
    signals_with_total = f"array_append(IF(counted, {signals}, array()), string(NULL))"
    return (
        distinct_actions.selectExpr(
            "uid", "counted", f"explode({signals_with_total}) AS signal"
        )
        .groupBy("uid", "signal")
        .agg(expr("count_if(counted) AS count"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from ``signal`` to feature ``index``, held in a DataFrame to scale to any size."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, counts: DataFrame) -> "Vocabulary":
        """Build a vocabulary of the distinct non-null signals, indexed from 0 in sorted order."""
        signals = counts.select("signal").filter("signal IS NOT NULL").distinct()
        numbered = with_row_number(signals, [], ["signal"], "place")
        table = broadcast_if_small(
            numbered.selectExpr("signal", "int(place - 1) AS index")
        )
        return cls(table, table.count())

    def per_user(self, counts: DataFrame, total_sql: str) -> DataFrame:
        """Aggregate sorted (index, count) pairs as ``shown`` and ``total_sql`` as ``actions``."""
        entries_sql = "sort_array(collect_list(struct(index, count)) FILTER (WHERE index IS NOT NULL))"
        indexed = counts.join(self.table, "signal", "left")
        return indexed.groupBy("uid").agg(
            expr(entries_sql).alias("shown"), expr(total_sql).alias("actions")
        )


def sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector column from SQL expressions for its index and value arrays.

    Spark has no built-in function to construct one, but can parse one from its fields as JSON.
    """
    fields = (
        f"struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS values)"
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(expr(f"""'{{"vector":' || to_json({fields}) || '}}'"""), schema)[
        "vector"
    ]


def build_shopping_features(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build per-user ``features``: square roots of smoothed signal shares, and log action count."""
    shares = (
        f"transform(shown.count, count -> sqrt(count / (actions + {_PRIOR_ACTIONS})))"
    )
    features = sparse_vector(
        vocabulary.size + 1,
        f"array_append(shown.index, {vocabulary.size})",
        f"array_append({shares}, log1p(actions))",
    )
    return vocabulary.per_user(counts, "max(count)").select(
        "uid", features.alias("features")
    )


def repartition_deterministically(users: DataFrame, num_users: int) -> DataFrame:
    """Repartition and sort by ``uid`` based only on the data, so that training is reproducible."""
    num_partitions = max(1, math.ceil(num_users / USERS_PER_TASK))
    return users.repartition(num_partitions, "uid").sortWithinPartitions("uid")
