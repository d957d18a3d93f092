"""Check source mixtures against their token budgets, and the exponent against its definition."""

from collections import Counter

import numpy as np
import pytest

from tagloom.llm.mixing import MixTarget, mix_sources, solve_exponent
from tagloom.llm.queries import source_mixture
from tagloom.operators import broadcasts
from tests.llm.support import write_table, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

SIZES = np.array([100.0, 5000, 90_000])
COUNTS = np.array([3.0, 2, 1])
SOURCES = ["web"] * 17 + ["books", "books", None]
SKEWED_ROWS = [(n, SOURCES[n % 20], n % 7 + 1) for n in range(4000)]
SCHEMA = "doc_id bigint, source string, n bigint"


def weights(exponent):
    raw_weights = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def entropy(exponent):
    return -weights(exponent) @ np.log(weights(exponent))


@pytest.mark.parametrize("evenness", [0, 0.3, 0.9, 1])
def test_bisection_converges_to_target_entropy(evenness):
    exponent = solve_exponent(SIZES, COUNTS, MixTarget(evenness, max_epochs=1000))
    assert entropy(exponent) == pytest.approx(
        entropy(1) + evenness * (np.log(6) - entropy(1))
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = solve_exponent(SIZES, COUNTS, MixTarget(1, max_epochs=3))
    assert weights(exponent)[0] * (SIZES @ COUNTS) / SIZES[0] == pytest.approx(3)


def test_sampling_fills_source_budgets_evenly_and_deterministically(spark, monkeypatch):
    df = with_conflicting_columns(create_df(spark, SKEWED_ROWS, SCHEMA))
    sampled = mix_sources(df, tokens="n").orderBy("position").collect()
    source_tokens = Counter()
    sampled_tokens = Counter()
    first_half_tokens = Counter()
    for _, source, tokens in SKEWED_ROWS:
        source_tokens[source] += tokens
    for index, row in enumerate(sampled):
        sampled_tokens[row.source] += row.n
        first_half_tokens[row.source] += row.n * (index < len(sampled) / 2)
    raw_weights = {
        source: size ** sampled[0].exponent for source, size in source_tokens.items()
    }
    doc_counts = Counter(row.doc_id for row in sampled)
    for source, weight in {(row.source, row.weight) for row in sampled}:
        assert weight == pytest.approx(raw_weights[source] / sum(raw_weights.values()))
        assert 0 <= round(weight * source_tokens.total()) - sampled_tokens[source] < 7
        assert first_half_tokens[source] / first_half_tokens.total() == pytest.approx(
            weight, abs=0.03
        )
        full_epochs = sampled_tokens[source] // source_tokens[source]
        assert {
            doc_counts[n] for n, doc_source, _ in SKEWED_ROWS if doc_source == source
        } == {full_epochs, full_epochs + 1}
    assert (
        sampled_tokens["web"] < source_tokens["web"]
        and sampled_tokens[None] > 2 * source_tokens[None]
    )
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
    assert sampled[0].position > 0 and sampled[-1].position < 1

    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    assert set(mix_sources(df.repartition(7), tokens="n").collect()) == set(sampled)


def test_budget_is_capped_by_max_epochs(spark):
    target = MixTarget(max_epochs=2, budget=10**9)
    sampled = mix_sources(
        create_df(spark, SKEWED_ROWS[:100], SCHEMA), target, tokens="n", seed=5
    ).collect()
    assert Counter(row.doc_id for row in sampled) == dict.fromkeys(range(100), 2)


def test_single_source_keeps_all_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, generate_text(100_000, 1)),
    ]
    input_dir = write_table(
        create_df(spark, rows, "doc_id bigint, text string"), tmp_path, "documents"
    )
    sampled_df = source_mixture(spark, input_dir).select(
        "doc_id", "n_tokens", "weight", "epoch"
    )
    expected_sizes = [(None, 3), (1, 1), (2, 1), (3, 2), (3, 2), (4, 100_001)]
    assert collect_sorted_tuples(sampled_df) == [
        (*size, 1.0, 0) for size in expected_sizes
    ]


def test_replaces_conflicting_column_on_empty_input(spark):
    sampled_df = mix_sources(
        create_df(spark, [], "doc_id bigint, source string, text string, Epoch string")
    )
    assert sampled_df.columns == [
        "doc_id",
        "source",
        "text",
        "weight",
        "exponent",
        "epoch",
        "position",
    ]
    assert sampled_df.collect() == []
