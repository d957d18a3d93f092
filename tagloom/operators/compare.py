"""Compare two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.functions.columns import first_matching_label


def compare_row_counts(
    left: DataFrame, right: DataFrame, count_cols: tuple[str, str]
) -> DataFrame:
    """Count the occurrences of each distinct row on each side, using null-safe equality.

    This gives the same information as ``exceptAll`` in both directions with a single shuffle.
    """
    union_df = left.selectExpr("*", "true AS _left").unionByName(
        right.selectExpr("*", "false AS _left")
    )
    left_col, right_col = count_cols
    return union_df.groupBy(*left.columns).agg(
        expr("count_if(_left)").alias(left_col),
        expr("count_if(NOT _left)").alias(right_col),
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return the keys whose value was added, removed or changed. Null values count as absent."""
    old_col = f"old_{value_col}"
    new_col = f"new_{value_col}"
    joined_df = old_df.selectExpr(key, f"{value_col} AS {old_col}").join(
        new_df.selectExpr(key, f"{value_col} AS {new_col}"), key, "full"
    )
    change_type = first_matching_label(
        {"added": f"{old_col} IS NULL", "removed": f"{new_col} IS NULL"}, "changed"
    )
    return joined_df.filter(f"{old_col} IS DISTINCT FROM {new_col}").select(
        key, change_type.alias("change_type"), old_col, new_col
    )
