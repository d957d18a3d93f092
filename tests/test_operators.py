"""Test the generic operators against brute-force implementations on inputs with a hot key."""

import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, spark_partition_id

from tagloom.operators import broadcasts, joins, timeline
from tagloom.operators.compare import compare_row_counts, diff_snapshots
from tagloom.operators.graphs import connected_components
from tagloom.operators.joins import as_of_join, interval_join, get_latest_matched_rows
from tagloom.operators.monotonic import DedupRule, dedupe_monotonic
from tagloom.operators.statistics import (
    compute_exact_median,
    take_smallest,
    with_row_number,
)
from tagloom.operators.timeline import (
    RunningDistinct,
    RunningConcat,
    RunningMax,
    LastNonNull,
    Timeline,
    RunningSum,
)
from tagloom.session import materialize_all
from tests.support import create_df, collect_sorted_tuples

RULE = DedupRule(key="k", time="t", ties=["n"], version="v", ttl_ms=10)
ROWS = "k string, t bigint, n bigint, v bigint"


def skewed_rows(seed: int, count: int, times: int, values: list) -> list[tuple]:
    rng = Random(seed)
    keys = ["hot"] * 8 + [None] * 4 + ["", "a", "b", "z", "😊"]
    return [
        (rng.choice(keys), rng.randrange(-times // 4, times), n, rng.choice(values))
        for n in range(count)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return list(groups.values())


@pytest.mark.parametrize("min_slice_rows", [3, 10_000])
def test_running_aggregates_are_independent_of_slice_size(
    spark, monkeypatch, min_slice_rows
):
    monkeypatch.setattr(timeline, "MIN_SLICE_ROWS", min_slice_rows)
    rows = skewed_rows(
        seed=1, count=400, times=30, values=[None] * 30 + list(range(-5, 20))
    )
    expected = {}
    for group in group_by_key(rows):
        for index, (_, _, n, _) in enumerate(group):
            running_values = [
                row[3] for row in group[: index + 1] if row[3] is not None
            ]
            preceding_values = [row[3] for row in group[:index] if row[3] is not None]
            following_values = [
                row[3] for row in group[index + 1 :] if row[3] is not None
            ]
            expected[n] = (
                sum(running_values) if running_values else None,
                max(preceding_values, default=None),
                next(reversed(running_values), None),
                next(iter(following_values), None),
                sorted(set(running_values)),
                sorted(running_values),
            )
    result = Timeline.of(create_df(spark, rows, ROWS), ["k"], ["t", "n"]).running(
        total=RunningSum("v"),
        highest=RunningMax("v", inclusive=False),
        last=LastNonNull("v"),
        following=LastNonNull("v", inclusive=False, backward=True),
        distinct=RunningDistinct("v"),
        gathered=RunningConcat(array_compact(array("v"))),
    )
    actual = {
        r.n: (*r[4:8], sorted(r.distinct), sorted(r.gathered))
        for r in result.rows.collect()
    }
    assert actual == expected


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", "0 AS t", "id AS n"
    )
    sliced = Timeline.of(df, ["k"], ["t", "n"]).sliced
    max_slice_rows = (
        sliced.groupBy("k", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 60_000 / 8


@pytest.mark.usefixtures("tiny_limits")
def test_row_number_is_global_without_partition_keys(spark):
    numbered = with_row_number(
        spark.range(200).selectExpr("-id AS x"), [], ["x"], "place"
    )
    assert collect_sorted_tuples(numbered) == [(x - 200, x) for x in range(1, 201)]


def reference_deduplicate(rows: list[tuple]) -> list[int]:
    retained_ids = []
    for group in group_by_key(rows):
        last_retained = None
        for _, time, row_id, version in group:
            if (
                last_retained is None
                or version > last_retained[1]
                or time - last_retained[0] >= RULE.ttl_ms
            ):
                last_retained = (time, version)
                retained_ids.append(row_id)
    return sorted(retained_ids)


def test_dedupe_keeps_rows_with_newer_version_or_after_ttl(spark):
    events = [(0, 100), (1, 100), (2, 90), (3, 110), (12, 110), (13, 50), (14, 60)]
    df = create_df(spark, [("k", t, n, v) for n, (t, v) in enumerate(events)], ROWS)
    assert collect_sorted_tuples(dedupe_monotonic(df, RULE).select("t")) == [
        (0,),
        (3,),
        (13,),
        (14,),
    ]


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("max_walked_rows", [1, 40, 10_000])
def test_hot_key_dedupe_matches_sequential_scan(spark, max_walked_rows):
    cases = [
        (5, [1, 2, 3]),
        (300, [7]),
        (300, [1, 2]),
        (300, range(50)),
        (3000, range(4)),
    ]
    rows = [
        (f"{key}-{case_id}", t, n + 1000 * case_id, v)
        for case_id, (max_time, versions) in enumerate(cases)
        for key, t, n, v in skewed_rows(case_id, 500, max_time, list(versions))
    ]
    rows += [("falling", t, 9000 + t, -t) for t in range(200)]
    deduped = dedupe_monotonic(create_df(spark, rows, ROWS), RULE, max_walked_rows)
    assert sorted(row.n for row in deduped.collect()) == reference_deduplicate(rows)


@pytest.mark.parametrize("pairs_per_salt", [10, 50_000])
def test_interval_join_matches_each_pair_once_with_inclusive_bounds(
    spark, monkeypatch, pairs_per_salt
):
    monkeypatch.setattr(joins, "PAIRS_PER_SALT", pairs_per_salt)
    times = [*range(-60, 60), -(2**63), 2**63 - 1]
    left = create_df(
        spark, [(key, t) for key in (1, None) for t in times], "k int, a bigint"
    )
    pairs = interval_join(left, left.toDF("k", "b"), "k", ("a", "b"), within_ms=3)
    assert collect_sorted_tuples(pairs) == sorted(
        (1, a, b) for a in times for b in times if abs(a - b) <= 3
    )


def test_interval_join_distributes_hot_key_burst_across_partitions(spark):
    left = spark.range(2000).selectExpr("1 AS k", "0L AS a", "id AS n")
    right = spark.range(500).selectExpr("1 AS k", "0L AS b")
    pairs = interval_join(*materialize_all(left, right), "k", ("a", "b"), within_ms=3)
    partition_sizes = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 500_000


def test_latest_matched_rows_equal_brute_force_result(spark):
    rng = Random(3)
    left = [(key, rng.randrange(-40, 40), n) for key in range(200) for n in range(4)]
    right = [
        (key, rng.randrange(-9, 9) + key % 40) for key in range(200) for _ in range(6)
    ]
    matched = [
        row
        for row in left
        for key, b in right
        if key == row[0] and abs(row[1] - b) <= 5
    ]
    expected = list({row[0]: row for row in sorted(matched)}.values())
    input_dfs = create_df(spark, left, "k int, a bigint, n int"), create_df(
        spark, right, "k int, b bigint"
    )
    assert (
        collect_sorted_tuples(
            get_latest_matched_rows(*input_dfs, "k", ("a", "b"), 5, tie="n")
        )
        == expected
    )


def test_as_of_join_matches_latest_version_at_or_before_each_fact(spark):
    rows = [("a", 5, 1, 10), ("a", 5, 2, 20), ("a", 9, 3, 30), (None, 0, 4, 0)]
    versions = create_df(spark, rows, ROWS)
    facts = create_df(
        spark, [("a", 4), ("a", 5), ("a", 8), ("b", 9), (None, 9)], "k string, t bigint"
    )
    matched = as_of_join(facts, versions, "k", "t", ["n"], "version").select(
        "k", "t", "version.v"
    )
    expected = [
        (None, 9, None),
        ("a", 4, None),
        ("a", 5, 20),
        ("a", 8, 20),
        ("b", 9, None),
    ]
    assert collect_sorted_tuples(matched) == expected


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain, star = range(50_000), range(60_000, 60_200)
    edges = (
        [(n, n + 1) for n in chain[:-1]]
        + [(n, star[0]) for n in star]
        + [(-1, -2), (-2, -1)]
    )
    members = defaultdict(list)
    labels = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    for node, component in collect_sorted_tuples(labels):
        members[component].append(node)
    assert sorted(members.values()) == [[-2, -1], list(chain), list(star)]


@pytest.mark.usefixtures("tiny_limits")
def test_exact_median(spark):
    rows = skewed_rows(seed=2, count=300, times=4, values=[None, 5, 5, 5, *range(40)])
    expected = {
        group[0][0]: statistics.median(row[3] for row in group if row[3] is not None)
        for group in group_by_key(rows)
    }
    assert (
        dict(
            compute_exact_median(
                create_df(spark, rows, ROWS), ["k"], "v", "median"
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("base", [0, 2**62])
def test_take_smallest_is_exact_beyond_double_precision(spark, base):
    df = spark.range(50_000).selectExpr(f"{base} + id * 7919 % 50000 AS x")
    assert [row.x - base for row in take_smallest(df, "x", 30).collect()] == list(
        range(30)
    )


def test_rows_are_compared_as_multisets_with_null_safe_equality(spark):
    left, right = [1, 1, None, 2], [1, None, 3]
    input_dfs = (create_df(spark, zip(values), "x int") for values in (left, right))
    row_counts = compare_row_counts(*input_dfs, ("left", "right")).collect()
    assert Counter({row.x: row.left for row in row_counts}) == Counter(left)
    assert Counter({row.x: row.right for row in row_counts}) == Counter(right)


def test_diff_snapshots_treats_null_as_absent(spark):
    old = create_df(
        spark, [(1, "a"), (2, "a"), (3, "a"), (4, None), (5, None)], "k int, tag string"
    )
    new = create_df(
        spark, [(1, "a"), (2, "b"), (3, None), (4, "b")], "k int, tag string"
    )
    expected = [
        (2, "changed", "a", "b"),
        (3, "removed", "a", None),
        (4, "added", None, "b"),
    ]
    assert collect_sorted_tuples(diff_snapshots(old, new, "k", "tag")) == expected


@pytest.mark.parametrize(
    ("file_limit", "limit", "expected"),
    [(1 << 20, 0, True), (100, 1 << 20, True), (100, 100, False)],
)
def test_broadcast_hint_is_applied_only_within_size_limit(
    spark, tmp_path, capsys, monkeypatch, file_limit, limit, expected
):
    monkeypatch.setattr(broadcasts, "TINY_FILE_BYTES", file_limit)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", limit)
    spark.range(1000).write.parquet(str(tmp_path / "a table"))
    broadcasts.as_lookup(spark.read.parquet(str(tmp_path / "a table"))).explain(
        extended=True
    )
    assert ("strategy=broadcast" in capsys.readouterr().out) == expected
