"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from itertools import combinations

import pytest

from tagloom import catalog
from tagloom.jobs import estimates as jobs
from tagloom.plans import estimates
from tests.support import run_sql, run_reference_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir):
    return data_dir / "sf0.01" if request.param == "sample" else awkward_dir


def is_within_tolerance(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_rolling_reach(spark, folder):
    exact_rows = run_sql(
        folder,
        """WITH seen AS (SELECT DISTINCT category, ts::DATE AS day, uid FROM user_actions
                         WHERE uid IS NOT NULL)
           SELECT a.category, a.day, count(DISTINCT a.uid) AS users, count(DISTINCT b.uid) AS reach
           FROM seen a JOIN seen b ON a.category = b.category AND b.day BETWEEN a.day - 29 AND a.day
           GROUP BY ALL""",
    )
    estimates_by_key = {
        row[:2]: row for row in jobs.approx_rolling_reach(spark, folder).collect()
    }
    assert len(estimates_by_key) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates_by_key[row["category"], row["day"]]
        assert is_within_tolerance(estimate.day_users, row["users"], row["users"])
        assert is_within_tolerance(estimate.reach_30d, row["reach"], row["reach"])


def test_audience_overlap(spark, folder):
    rows = run_sql(
        folder,
        """SELECT category, list(uid) AS buyers FROM user_actions
           WHERE action = 'purchase' AND uid IS NOT NULL AND category IS NOT NULL GROUP BY ALL""",
    )
    buyers = {row["category"]: set(row["buyers"]) for row in rows}
    actual = jobs.approx_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(buyers), 2))
    for a, b, approx_union, approx_overlap in actual:
        exact_union = len(buyers[a] | buyers[b])
        assert is_within_tolerance(
            approx_union, exact_union, exact_union
        ) and is_within_tolerance(
            approx_overlap, len(buyers[a] & buyers[b]), exact_union
        )
        assert 0 <= approx_overlap <= approx_union


def test_audience_overlap_far_above_sketch_capacity(spark):
    actions_df = spark.range(1_000_000).selectExpr(
        "id DIV 2 + id % 2 * 200000 AS uid",
        "'purchase' AS action",
        "string(id % 2) AS category",
    )
    (row,) = estimates.estimate_audience_overlap(actions_df).collect()
    assert is_within_tolerance(
        row.either_users, 700_000, 700_000
    ) and is_within_tolerance(row.both_users, 300_000, 700_000)


def test_body_percentiles(spark, folder):
    groups = {}
    for row in run_reference_sql(folder, "measurement_cleaning"):
        if row["status"] == "ok":
            groups.setdefault((row["kind"], row["source"] or "unknown"), []).append(
                row["amount"]
            )
    actual = jobs.approx_body_percentiles(spark, folder).collect()
    assert len(actual) == 7 * len(groups)
    for kind, source, pct, record_count, amount in actual:
        amounts = groups[kind, source]
        assert record_count == len(amounts) and amount in amounts
        assert (
            sum(value < amount for value in amounts) / record_count <= pct / 100 + 0.005
        )
        assert (
            sum(value <= amount for value in amounts) / record_count
            >= pct / 100 - 0.005
        )


def assert_frequent_terms(actual, exact_counts):
    total = sum(exact_counts.values())
    frequent_terms = {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_terms <= {row.term for row in actual}
    for term, searches, total_searches in actual:
        assert total_searches == total and exact_counts[term] >= 0.004 * total
        assert abs(searches - exact_counts[term]) <= 0.001 * total


def test_frequent_search_terms(spark, folder):
    counts_sql = f"""SELECT search_item, count(*) AS n FROM ({catalog.get_job_sql("device_events")})
                 WHERE search_item <> '' GROUP BY ALL"""
    exact_counts = {row["search_item"]: row["n"] for row in run_sql(folder, counts_sql)}
    assert_frequent_terms(
        jobs.approx_frequent_search_terms(spark, folder).collect(), exact_counts
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_sql = "CASE WHEN id % 1000 < 5 THEN 'just' WHEN id % 1000 < 8 THEN 'rare' ELSE string(id) END"
    events_df = spark.range(200_000).selectExpr(f"{term_sql} AS search_item")
    exact_counts = dict(events_df.groupBy("search_item").count().collect())
    assert_frequent_terms(
        estimates.find_frequent_terms(events_df).collect(), exact_counts
    )
