"""Running aggregates per key that stay parallel under heavy key skew.

A plain window function sends all rows of a key to one task. A :class:`Timeline` instead range
partitions the rows, by key and time, into slices of about equal size. The window runs per slice,
and the few hot keys that span a slice boundary get the aggregates of their other slices joined in::

    Timeline.of(events, keys=["uid"], order=["seq"]).running(pv=RunningSum("views")).rows
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tagloom.functions.columns import ColumnOrName, as_column, typed_literal
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.session import materialize, get_shuffle_partitions

MIN_SLICE_ROWS = 1000
MAX_SLICES = 20_000
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 10
MAX_POSITION_BYTES = 512


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate of ``value`` over a key's ordered rows. Null values are skipped.

    ``inclusive`` includes the current row, and ``backward`` reverses the sort order.
    """

    value: ColumnOrName
    inclusive: bool = True
    backward: bool = False

    @abstractmethod
    def over(self, value: Column, frame: WindowSpec) -> Column:
        """Aggregate over an ordered window frame."""

    @abstractmethod
    def summarise(self, value: Column, position: Column) -> Column:
        """Compute the partial aggregate of a whole slice, whose rows may be in any order."""

    @abstractmethod
    def combine(self, carried: Column, own: Column) -> Column:
        """Merge the aggregate of the preceding slices with the running value within a slice."""

    def carry(self, partial: Column, preceding_slices: WindowSpec) -> Column:
        """Merge the partial aggregates of the preceding slices."""
        return self.over(partial, preceding_slices)


class RunningSum(RunningAggregate):
    """The cumulative sum."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return F.sum(value).over(frame)

    def summarise(self, value: Column, position: Column) -> Column:
        return F.sum(value)

    def combine(self, carried: Column, own: Column) -> Column:
        return coalesce(carried + own, own, carried)


class RunningMax(RunningAggregate):
    """The cumulative maximum."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return F.max(value).over(frame)

    def summarise(self, value: Column, position: Column) -> Column:
        return F.max(value)

    def combine(self, carried: Column, own: Column) -> Column:
        return greatest(carried, own)


class LastNonNull(RunningAggregate):
    """The last non-null value: a forward fill, or a backward fill if ``backward`` is set."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(frame)

    def summarise(self, value: Column, position: Column) -> Column:
        agg_func = min_by if self.backward else max_by
        return agg_func(value, when(value.isNotNull(), position))

    def combine(self, carried: Column, own: Column) -> Column:
        return coalesce(own, carried)


class RunningDistinct(RunningAggregate):
    """The cumulative set of distinct values, as an unordered array."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return collect_set(value).over(frame)

    def summarise(self, value: Column, position: Column) -> Column:
        return collect_set(value)

    def combine(self, carried: Column, own: Column) -> Column:
        return coalesce(array_union(carried, own), own)

    def carry(self, partial: Column, preceding_slices: WindowSpec) -> Column:
        return array_distinct(flatten(collect_list(partial).over(preceding_slices)))


class RunningConcat(RunningAggregate):
    """The cumulative concatenation of arrays, with no guaranteed element order."""

    def over(self, value: Column, frame: WindowSpec) -> Column:
        return flatten(collect_list(when(size(value) > 0, value)).over(frame))

    def summarise(self, value: Column, position: Column) -> Column:
        return flatten(collect_list(when(size(value) > 0, value)))

    def combine(self, carried: Column, own: Column) -> Column:
        return coalesce(concat(carried, own), own)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. The ``order`` columns must be unique within a key.

    ``cut_keys`` holds the hashes of the hot keys that are split into slices, if any. ``tasks`` is
    the target partition count, or ``None`` once the rows have been shuffled.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cut_keys: Sequence[int] | None
    tasks: int | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        weight: str = "1",
    ) -> "Timeline":
        """Materialize and slice ``rows``. Slice boundaries affect performance, never the result.

        Slices are balanced by ``weight``, an integer SQL expression for the cost of a row.
        """
        rows = materialize(rows)
        # Hash the key so that the boundaries stay small regardless of key length.
        position = struct(xxhash64(*keys).alias("_key"), *order)
        total_weight = rows.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_slices = max(
            1,
            min(
                num_partitions * SLICES_PER_TASK,
                total_weight // MIN_SLICE_ROWS,
                MAX_SLICES,
            ),
        )
        num_tasks = min(num_partitions, num_slices)
        boundaries = []
        if num_slices > 1:
            sample_rate_sql = (
                f"{weight} * {num_slices * SAMPLES_PER_SLICE / total_weight}D"
            )
            sample = _sample_sorted_positions(rows, position, sample_rate_sql)
            boundaries = _filter_hot_key_boundaries(
                sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
            )
        if not boundaries:
            return cls(rows, keys, order, None, num_tasks)
        boundary_array = typed_literal(
            boundaries, ArrayType(rows.select(position).schema[0].dataType)
        )
        sliced = _with_slice_id(rows, position, boundary_array, len(boundaries))
        return cls(
            sliced,
            keys,
            order,
            sorted({boundary["_key"] for boundary in boundaries}),
            num_tasks,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the running aggregate columns added so far."""
        return self.sliced.drop("_slice")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a function that filters rows or adds columns, keeping the same slices."""
        return replace(self, sliced=func(self.sliced))

    def running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per aggregate, replacing any column of the same name."""
        partition_cols = (
            list(self.keys) if self.cut_keys is None else [*self.keys, "_slice"]
        )
        window_exprs = {
            name: agg.over(
                as_column(agg.value),
                _build_window_spec(
                    partition_cols, self.order, agg.backward, agg.inclusive
                ),
            )
            for name, agg in aggregates.items()
        }
        # An explicit partition count stops Spark from coalescing slices that are small but costly.
        partitioned = (
            self.sliced.repartition(self.tasks, *partition_cols)
            if self.tasks
            else self.sliced
        )
        result = partitioned.withColumns(window_exprs)
        if self.cut_keys is not None:
            combined_exprs = {
                name: agg.combine(col(f"_carried.{name}"), col(name))
                for name, agg in aggregates.items()
            }
            carried = self._carried(aggregates).select(struct("*").alias("_carried"))
            joined = result.join(
                broadcast_if_small(carried),
                _null_safe_equals("_carried", partition_cols),
                "left",
            )
            result = joined.withColumns(combined_exprs).drop("_carried")
        return replace(self, sliced=result, tasks=None)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a hot key, aggregate the preceding slices (following, if backward)."""
        hot_key_rows = self.sliced.filter(xxhash64(*self.keys).isin(self.cut_keys))
        position = struct(*self.order)
        partials = hot_key_rows.groupBy(*self.keys, "_slice").agg(
            *(
                agg.summarise(as_column(agg.value), position).alias(name)
                for name, agg in aggregates.items()
            )
        )
        concat_cols = [
            name for name, agg in aggregates.items() if isinstance(agg, RunningConcat)
        ]
        if concat_cols:
            partials = materialize(partials)
        carried = partials.drop(*concat_cols).withColumns(
            {
                name: agg.carry(
                    col(name),
                    _build_window_spec(self.keys, ["_slice"], agg.backward, False),
                )
                for name, agg in aggregates.items()
                if name not in concat_cols
            }
        )
        for backward in {aggregates[name].backward for name in concat_cols}:
            array_cols = [
                name for name in concat_cols if aggregates[name].backward == backward
            ]
            propagated = self._handed_on(partials, array_cols, backward)
            carried = carried.join(
                propagated, _null_safe_equals("_to", [*self.keys, "_slice"]), "left"
            ).drop("_to")
        return carried

    def _handed_on(
        self, partials: DataFrame, array_cols: Sequence[str], backward: bool
    ) -> DataFrame:
        """Replicate each slice's arrays to every later slice and concatenate per target (``_to``).

        A window over a key's slices would build all the cumulative arrays in a single task.
        """
        last_slice = (F.min if backward else F.max)("_slice").alias("_last")
        last_slice_by_key = partials.groupBy(struct(*self.keys).alias("_of")).agg(
            last_slice
        )
        target = struct(*self.keys, col("_target").alias("_slice")).alias("_to")
        return (
            partials.join(
                broadcast_if_small(last_slice_by_key),
                _null_safe_equals("_of", self.keys),
            )
            .withColumn("_target", explode(sequence("_slice", "_last")))
            .filter("_target != _slice")
            .select(target, *array_cols)
            .repartition(get_shuffle_partitions(partials.sparkSession), "_to")
            .groupBy("_to")
            # Presorting once per slice makes it cheap for callers to sort every row's array.
            .agg(
                *(
                    sort_array(flatten(collect_list(name))).alias(name)
                    for name in array_cols
                )
            )
        )


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], backward: bool, inclusive: bool
) -> WindowSpec:
    ordering = [desc(name) for name in order] if backward else order
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )


def _null_safe_equals(struct_col: str, join_keys: Sequence[str]) -> Column:
    return expr(
        " AND ".join(f"`{name}` <=> {struct_col}.`{name}`" for name in join_keys)
    )


def _sample_sorted_positions(
    rows: DataFrame, position: Column, sample_rate_sql: str
) -> list[dict]:
    """Return a sorted sample of positions, excluding those over ``MAX_POSITION_BYTES``.

    ``sample_rate_sql`` gives the expected number of times that each row is sampled.
    """
    sampled = (
        rows.withColumn("_times", expr(f"int({sample_rate_sql} + rand(0))"))
        .filter("_times > 0")
        .select(explode(array_repeat(position, col("_times"))).alias("position"))
        .filter(f"octet_length(to_json(position)) <= {MAX_POSITION_BYTES}")
    )
    return json.loads(
        sampled.selectExpr("to_json(sort_array(collect_list(position)))").first()[0]
    )


def _filter_hot_key_boundaries(boundaries: list[dict]) -> list[dict]:
    """Keep the boundaries of keys that fill a whole slice. Smaller keys are not worth splitting."""
    key_groups = (
        list(group)
        for _, group in groupby(boundaries, lambda boundary: boundary["_key"])
    )
    return [boundary for group in key_groups if len(group) > 1 for boundary in group]


def _with_slice_id(
    rows: DataFrame, position: Column, boundaries: Column, count: int
) -> DataFrame:
    """Add ``_slice``, the number of sorted boundaries at or before each row, by binary search.

    One projection per step compiles to a few comparisons, whereas a lambda would be interpreted.
    """
    lower_bound = col("_slice")
    rows = rows.withColumns({"_position": position, "_slice": lit(0)})
    for bit in reversed(range(count.bit_length())):
        probe = lower_bound + (1 << bit)
        is_at_or_after = try_element_at(boundaries, probe) <= col("_position")
        rows = rows.withColumn(
            "_slice", when(is_at_or_after, probe).otherwise(lower_bound)
        )
    return rows.drop("_position")
