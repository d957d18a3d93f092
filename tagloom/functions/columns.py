"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def typed_literal(value: Any, data_type: str | ArrayType) -> Column:
    """Build a typed literal from a nested list or mapping, preserving decimal precision."""
    return from_json(lit(json.dumps(value, ensure_ascii=False, default=str)), data_type)


def create_literal_df(spark: SparkSession, structs: Column) -> DataFrame:
    """Create a DataFrame from a literal struct array. Unlike a list, it needs no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(structs))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters do not recompute them.

    Predicate pushdown through a projection would otherwise inline each expression at every use.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, Any], value_type: str
) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return try_element_at(
        typed_literal(dict(mapping), f"map<string, {value_type}>"), as_column(key)
    )


def first_matching_label(
    conditions: Mapping[str, Column | str], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Conditions may be Columns or SQL strings."""
    case_expr = None
    for label, condition in conditions.items():
        predicate = expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            when(predicate, label)
            if case_expr is None
            else case_expr.when(predicate, label)
        )
    return case_expr.otherwise(otherwise)
