"""Evaluate tag models on held-out users and tuned weights against a brute-force search."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tagloom import catalog
from tagloom.functions.demographics import AGE_BANDS
from tagloom.jobs import models
from tagloom.learning.classifier import label_probability, fit_and_predict
from tagloom.plans.age_model import PRODUCTION_WEIGHTS
from tagloom.sources.inputs import read_table
from tests.support import (
    cdc_message,
    cdc_feed_rows,
    run_log,
    run_sql,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

ONE_ACTION = [(1, 7, "view", 1, "手机", datetime(2025, 5, 1))]


def held_out(predictions):
    test_rows = predictions.filter("split = 'test'").collect()
    assert len(test_rows) >= 300 and all(row.uid % 5 == 0 for row in test_rows)
    return test_rows, sum(row.predicted == row.label for row in test_rows) / len(
        test_rows
    )


def test_gender_model_is_accurate_and_reproduces_predictions_after_reload(
    spark, data_dir, tmp_path
):
    predictions = models.learned_gender(spark, data_dir / "sf0.1", tmp_path)
    _, accuracy = held_out(predictions)
    assert accuracy >= 0.78
    assert run_log(tmp_path)[0]["accuracy"] == pytest.approx(accuracy)
    original_rows = collect_sorted_tuples(predictions)
    unlabeled_path = (
        write_tables(tmp_path / "source", {}) / "user_actions.parquet" / "all.parquet"
    )
    unlabeled_path.symlink_to(data_dir / "sf0.1" / "user_actions.parquet")
    rescored = models.learned_gender(
        spark, tmp_path / "source", tmp_path, reuse_model=True
    )
    assert [row[3:] for row in collect_sorted_tuples(rescored)] == [
        row[3:] for row in original_rows
    ]


def test_age_band_model_beats_majority_class_baseline(spark, data_dir):
    test_rows, accuracy = held_out(models.learned_age_band(spark, data_dir / "sf0.1"))
    baseline_accuracy = max(Counter(row.label for row in test_rows).values()) / len(
        test_rows
    )
    assert accuracy >= baseline_accuracy + 0.15
    assert all(
        row.predicted in AGE_BANDS and 1 / 6 <= row.confidence <= 1 for row in test_rows
    )


def test_held_out_labels_and_duplicate_rows_do_not_affect_predictions(
    spark, awkward_dir
):
    def predict_probabilities(actions, held_out_label):
        label_expr = f"IF(id % 5 = 0, '{held_out_label}', IF(id % 3 = 0, 'F', 'M'))"
        _, predictions = fit_and_predict(
            actions, spark.range(40).selectExpr("id AS uid", f"{label_expr} label")
        )
        return dict(predictions.select("uid", label_probability("F", 0.5)).collect())

    actions = read_table(spark, awkward_dir, "user_actions")
    assert predict_probabilities(
        actions.union(actions.filter("uid < 9")), "F"
    ) == predict_probabilities(actions, "M")


def test_predictions_with_empty_training_set(spark, tmp_path):
    source = write_tables(tmp_path, {"user_actions": ONE_ACTION})
    assert collect_sorted_tuples(models.learned_gender(spark, source)) == [
        (7, "unlabeled", None, 0.5, "F")
    ]
    assert collect_sorted_tuples(models.learned_age_band(spark, source)) == [
        (7, "unlabeled", None, None, None)
    ]
    assert collect_sorted_tuples(models.taste_clusters(spark, source)) == [
        (7, 1, 0, 0.0)
    ]
    assert collect_sorted_tuples(models.lookalike_audience(spark, source)) == [
        (7, False, 0.0, 1, True)
    ]


def test_predictions_with_a_single_label(spark, tmp_path):
    feed = cdc_feed_rows([cdc_message("user_info", {"id": 7, "gender": "M"}, 1)])
    source = write_tables(tmp_path, {"user_actions": ONE_ACTION, "cdc_feed": feed})
    assert collect_sorted_tuples(models.learned_gender(spark, source)) == [
        (7, "train", "M", 0.0, "M")
    ]


def test_held_out_buyers_outrank_other_users(spark, data_dir, tmp_path):
    ranked = models.lookalike_audience(spark, data_dir / "sf0.1", tmp_path).collect()
    ranked.sort(key=lambda row: (-row.score, row.uid))
    decile_size = -(-len(ranked) // 10)
    assert all(
        (row.place, row.selected) == (n + 1, n < decile_size)
        for n, row in enumerate(ranked)
    )
    assert spark.read.parquet(str(tmp_path / "lookalikes")).count() == decile_size
    buyer_scores = np.array([row.score for row in ranked if row.hidden_buyer])
    other_scores = np.array([row.score for row in ranked if not row.hidden_buyer])
    assert (
        len(buyer_scores) >= 50
        and (buyer_scores[:, None] > other_scores).mean() >= 0.65
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_taste_clusters_are_compact_and_deterministic_with_exact_distances(
    spark, data_dir, size
):
    source = data_dir / size
    users = collect_sorted_tuples(models.taste_clusters(spark, source))
    uids, action_counts, clusters, distances = zip(*users, strict=True)
    rows = run_sql(
        source,
        """PIVOT (SELECT DISTINCT * FROM user_actions
                  WHERE uid IS NOT NULL AND category IS NOT NULL)
           ON category USING count(*) GROUP BY uid ORDER BY uid""",
    )
    assert uids == tuple(row.pop("uid") for row in rows)
    counts, clusters = np.array([list(row.values()) for row in rows]), np.array(
        clusters
    )
    assert action_counts == tuple(counts.sum(axis=1))
    features = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [features[clusters == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(uids)), clusters], abs=1e-12
    )
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.9
    assert sum(distances) <= 0.75 * ((features - features.mean(axis=0)) ** 2).sum()
    rerun_clusters = collect_sorted_tuples(
        models.taste_clusters(spark, source).select("uid", "cluster")
    )
    assert rerun_clusters == list(zip(uids, clusters, strict=True))


@pytest.fixture(scope="module")
def rare_tastes(tmp_path_factory):
    """Write a dataset with 300 categories viewed by all users and eight rare, predictive ones."""
    views = [(uid, f"common {n}") for uid in range(80) for n in range(300)]
    views += [(uid, f"rare {uid % 8}") for uid in range(80)] * 100
    actions = [(uid, "view", category) for uid, category in views]
    actions += [(uid, "purchase", "珠宝") for uid in range(0, 80, 8)]
    users = [
        cdc_message("user_info", {"id": uid, "gender": "FM"[uid % 2]}, 1)
        for uid in range(80)
    ]
    rows = [
        (n, uid, action, 1, category, None)
        for n, (uid, action, category) in enumerate(actions)
    ]
    tables = {"user_actions": rows, "cdc_feed": cdc_feed_rows(users)}
    return write_tables(tmp_path_factory.mktemp("rare"), tables)


def test_clusters_separate_users_by_rare_categories(spark, rare_tastes):
    users = models.taste_clusters(spark, rare_tastes).collect()
    assert len({(row.uid % 8, row.cluster) for row in users}) == 8
    assert sum(row.distance for row in users) == pytest.approx(0, abs=1e-9)


def test_classifiers_learn_from_rare_categories(spark, rare_tastes):
    predictions = models.learned_gender(spark, rare_tastes)
    assert predictions.filter("predicted = label").count() == 80
    ranked = models.lookalike_audience(spark, rare_tastes)
    assert collect_sorted_tuples(ranked.filter("hidden_buyer").select("place")) == [
        (1,),
        (2,),
    ]


def test_tuned_weights_reach_reference_optimizer_loss(spark, data_dir):
    source = data_dir / "sf0.01"
    dimensions = list(PRODUCTION_WEIGHTS)
    labels = {
        row["uid"]: row["age_group"]
        for row in run_reference_sql(source, "user_current_state")
    }
    coefficients = {}
    for row in run_sql(
        source, f"FROM ({catalog.get_job_sql('user_band_scores')}) WHERE score > 0"
    ):
        if labels.get(row["uid"]) in AGE_BANDS:
            cell = (row["band_number"] - 1, dimensions.index(row["dimension"]))
            matrix = coefficients.setdefault(row["uid"], np.zeros((6, 6)))
            matrix[cell] = row["score"] / PRODUCTION_WEIGHTS[row["dimension"]]
    margins = np.array(
        [10 * (m - m[AGE_BANDS.index(labels[u])]) for u, m in coefficients.items()]
    )

    def compute_loss(weights):
        return np.log(np.exp(margins @ weights).sum(axis=1)).mean()

    reference_weights = np.full(6, 1 / 6)
    for _ in range(5000):
        odds = np.exp(margins @ reference_weights)
        gradient = np.einsum(
            "ub,ubd->d", odds / odds.sum(axis=1, keepdims=True), margins
        ) / len(odds)
        reference_weights *= np.exp(-0.3 * gradient)
        reference_weights /= reference_weights.sum()

    rows = {
        row.dimension: row for row in models.age_weight_tuning(spark, source).collect()
    }
    tuned_weights = np.array([rows[dimension].weight for dimension in dimensions])
    assert tuned_weights.min() >= 0 and tuned_weights.sum() == pytest.approx(1)
    assert rows["time"].users == len(margins)
    assert rows["time"].base_loss == pytest.approx(
        compute_loss(np.array(list(PRODUCTION_WEIGHTS.values())))
    )
    assert rows["time"].tuned_loss == pytest.approx(compute_loss(tuned_weights))
    assert compute_loss(tuned_weights) <= compute_loss(reference_weights) + 1e-4
