"""Temporal joins: interval, as-of and nearest-match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from tagloom.functions.times import period_index, to_timestamp
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.compare import compare_row_counts
from tagloom.operators.latest import get_latest_per_key
from tagloom.operators.timeline import LastNonNull, Timeline
from tagloom.session import get_shuffle_partitions

# Time bucket width, in join intervals. Wider buckets replicate fewer right rows into a second
# bucket (a quarter at this setting), while narrower ones compare fewer non-matching rows.
INTERVALS_PER_BUCKET = 8

PAIRS_PER_SALT = 50_000
SALTS_PER_TASK = 4

# A stream's hot keys are not known in advance, so every key is salted over a FAN_OUT x FAN_OUT grid.
FAN_OUT = 2


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    times: tuple[str, str],
    within_ms: int,
    disorder_ms: int = 0,
    fan_out: int = FAN_OUT,
    salted: bool = True,
) -> DataFrame:
    """Join rows with the same key whose times are at most ``within_ms`` apart, inclusive.

    ``times`` names the left and right epoch-millisecond columns. The join key includes a time
    bucket, so a hot key is spread over many tasks and only nearby rows are compared.

    In streaming mode, rows may arrive up to ``disorder_ms`` out of order and stay in state only
    while a match can still arrive. Each row is replicated ``fan_out`` times, which spreads a key's
    burst within one bucket over ``fan_out ** 2`` tasks. ``fan_out`` must not change for the
    lifetime of the stream.

    In batch mode, ``salted`` enables salting of skewed buckets only. It scans both inputs twice,
    so they should be stored or materialized.
    """
    left_time, right_time = times
    first_bucket, last_bucket = (
        f"({right_time} DIV {within_ms} {offset}) DIV {INTERVALS_PER_BUCKET}"
        for offset in ("- 1", "+ 1")
    )
    left = left.selectExpr(
        "*", f"{left_time} DIV {within_ms} DIV {INTERVALS_PER_BUCKET} _bucket"
    )
    right = right.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS _bucket"
    )
    # Written as an equality because stream-stream joins treat any inequality as a watermark bound.
    conditions = [f"try_subtract({left_time}, {right_time}) DIV {within_ms + 1} = 0"]
    if left.isStreaming and right.isStreaming:
        left, right = _apply_grid_salting(left, right, fan_out)
        left = with_watermark(left, left_time, disorder_ms, "_left_at")
        right = with_watermark(right, right_time, disorder_ms, "_right_at")
        interval = f"INTERVAL {within_ms} MILLISECONDS"
        conditions += [
            f"_right_at >= _left_at - {interval}",
            f"_right_at <= _left_at + {interval}",
        ]
    else:
        if salted:
            left, right = _salt_skewed_buckets(left, right, [key, "_bucket"])
        # Force a sort-merge join: both sides grow with the data, and a topic's compressed size
        # is a poor estimate of their size.
        right = right.hint("merge")
    right_key_aliases = {
        name: f"_right_{name}"
        for name in (key, "_bucket", "_salt")
        if name in left.columns
    }
    conditions += [f"{name} = {alias}" for name, alias in right_key_aliases.items()]
    joined_df = left.join(
        right.withColumnsRenamed(right_key_aliases), expr(" AND ".join(conditions))
    )
    return joined_df.drop(
        "_bucket", "_salt", "_left_at", "_right_at", *right_key_aliases.values()
    )


def _apply_grid_salting(
    left: DataFrame, right: DataFrame, grid_size: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each left row across a grid row and each right row down a grid column.

    Every left/right pair then shares exactly one salt value.
    """
    grid_index = f"pmod(hash(*), {grid_size})"
    max_index = grid_size - 1
    left_salts = f"sequence({grid_index} * {grid_size}, {grid_index} * {grid_size} + {max_index})"
    right_salts = (
        f"sequence({grid_index}, {grid_index} + {max_index * grid_size}, {grid_size})"
    )
    return (
        left.selectExpr("*", f"explode({left_salts}) AS _salt"),
        right.selectExpr("*", f"explode({right_salts}) AS _salt"),
    )


def _salt_skewed_buckets(
    left: DataFrame, right: DataFrame, bucket_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """For buckets that produce too many pairs, salt the larger side and replicate the smaller.

    Spark's own skew handling is based on partition bytes, so it misses a many-to-many join
    explosion caused by just a few thousand rows.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_salts_sql = f"int(least(double(lefts) * rights / {PAIRS_PER_SALT}, {SALTS_PER_TASK * num_partitions}))"
    skewed_buckets_df = (
        compare_row_counts(
            left.select(*bucket_cols), right.select(*bucket_cols), ("lefts", "rights")
        )
        .selectExpr(
            *bucket_cols,
            f"{num_salts_sql} AS _salts",
            "lefts >= rights AS _left_is_larger",
        )
        .filter("_salts > 1")
    )
    if skewed_buckets_df.isEmpty():
        return left, right
    skewed_buckets_df = broadcast_if_small(skewed_buckets_df)

    def with_salt(df: DataFrame, is_larger_sql: str) -> DataFrame:
        salts_sql = f"""CASE WHEN _salts IS NULL THEN array(0)
            WHEN {is_larger_sql} THEN array(pmod(hash(*), _salts)) ELSE sequence(0, _salts - 1) END"""
        return (
            df.join(skewed_buckets_df, bucket_cols, "left")
            .selectExpr(*df.columns, f"explode({salts_sql}) AS _salt")
            .repartition(num_partitions, *bucket_cols, "_salt")
        )

    return with_salt(left, "_left_is_larger"), with_salt(right, "NOT _left_is_larger")


def get_latest_matched_rows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    times: tuple[str, str],
    within_ms: int,
    tie: str,
) -> DataFrame:
    """Return the latest left row per key that :func:`interval_join` would match.

    Avoids generating all pairs. A left row that matches any right row in a period of ``within_ms``
    also matches that period's earliest or latest row. The right side is therefore reduced to those
    two timestamps per period, and each left row matches at most six.
    """
    left_time, right_time = times
    period_bounds_df = (
        right.groupBy(key, period_index(right_time, within_ms))
        .agg(
            expr(
                f"array_distinct(array(min({right_time}), max({right_time}))) AS _ends"
            )
        )
        .selectExpr(key, "explode(_ends) AS _end")
    )
    matched_df = interval_join(
        left, period_bounds_df, key, (left_time, "_end"), within_ms, salted=False
    )
    return get_latest_per_key(matched_df.drop("_end"), [key], [left_time, tie])


def with_watermark(
    rows: DataFrame, epoch_ms_col: str, disorder_ms: int, name: str
) -> DataFrame:
    """Add the watermarked timestamp column ``name``, derived from an epoch-millisecond column."""
    # A new stream's watermark starts at the epoch and would drop timestamps at or before it.
    timestamped_df = rows.withColumn(name, to_timestamp(epoch_ms_col, earliest_ms=1))
    return timestamped_df.withWatermark(name, f"{disorder_ms} milliseconds")


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time: str,
    ties: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the struct ``name``: the key's latest version at or before each fact's time, or null.

    Both inputs must have the ``key`` and ``time`` columns. ``ties`` lists tie-breaker columns from
    either input that order its rows with equal times. Uses a union and forward fill, so no pairs
    are generated regardless of how many facts and versions a key has.
    """
    version_tie_cols = [tie for tie in ties if tie in versions_df.columns]
    tagged_versions_df = versions_df.filter(isnotnull(key)).selectExpr(
        key, time, *version_tie_cols, f"struct(*) AS {name}", "false AS _is_fact"
    )
    union_df = facts_df.withColumn("_is_fact", lit(True)).unionByName(
        tagged_versions_df, allowMissingColumns=True
    )
    timeline = Timeline.of(union_df, [key], [time, "_is_fact", *ties]).running(
        **{name: LastNonNull(name)}
    )
    return timeline.rows.filter("_is_fact").selectExpr(*facts_df.columns, name)


def with_nearest_match_gap(
    rows: DataFrame, key: str, time: str, tie: str, is_partner: str, name: str
) -> DataFrame:
    """Add ``name``: the time gap to the nearest candidate with the same key, in either direction.

    ``is_partner`` is a SQL predicate that selects the candidate rows. The gap shows whether an
    interval join would find a match without generating its pairs. It is null for keys with no
    candidates.
    """
    candidate_time = expr(f"IF({is_partner}, {time}, NULL)")
    timeline = Timeline.of(rows, [key], [time, tie]).running(
        _before=LastNonNull(candidate_time),
        _after=LastNonNull(candidate_time, backward=True),
    )
    gap = expr(f"least(try_subtract({time}, _before), try_subtract(_after, {time}))")
    return timeline.rows.withColumn(name, gap).drop("_before", "_after")
