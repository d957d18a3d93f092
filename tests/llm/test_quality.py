"""Test the classifier on held-out labels, and its predictions against a naive tree traversal."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tagloom.llm import quality
from tagloom.llm.boosting import BoostingSettings, fit_forest
from tagloom.llm.queries import HOLDOUT_CONDITION, quality_scores
from tagloom.llm.tables import read_corpus_table
from tests.llm.support import write_table, documents, generate_text
from tests.support import create_df, collect_sorted_tuples


def labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int")


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    samples = np.random.default_rng(1).normal(size=(3000, 5)).astype(np.float32)
    targets = ((samples[:, 1] > 0.3) ^ (samples[:, 3] > -0.4)).astype(int)
    forest = fit_forest(samples[:2000], targets[:2000], BoostingSettings())
    probabilities = forest.predict(samples[2000:])
    assert ((probabilities >= 0.5) == targets[2000:]).mean() >= 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves, strict=True))
    margins = [
        forest.bias + sum(traverse_tree(row, *tree) for tree in trees)
        for row in samples[2000:2050]
    ]
    assert probabilities[:50] == pytest.approx(1 / (1 + np.exp(-np.array(margins))))


def test_holdout_recall_is_high_for_both_classes(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    labels_df = read_corpus_table(spark, source_dir, "labels")
    scored_df = quality_scores(spark, source_dir).join(labels_df, "doc_id")
    accuracy = expr("avg(int(predicted = quality))")
    recall = dict(
        scored_df.filter("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert recall[0] >= 0.9 and recall[1] >= 0.98


def test_scores_depend_only_on_text_and_training_labels(spark, data_dir, tmp_path):
    source_dir = data_dir / "sf0.001"
    flipped_label = expr(f"IF({HOLDOUT_CONDITION}, 1 - quality, quality)")
    docs_df, labels_df = (
        read_corpus_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    write_table(labels_df.withColumn("quality", flipped_label), tmp_path, "labels")
    write_table(docs_df.select("doc_id", "text").repartition(5), tmp_path, "documents")
    assert collect_sorted_tuples(
        quality_scores(spark, tmp_path)
    ) == collect_sorted_tuples(quality_scores(spark, source_dir))


def test_edge_case_rows_with_capped_training_sample(spark):
    # The all-caps texts are synthetic spam.
    rows = [
        (n, generate_text(50 + n, n) if n % 2 else "BUY!! " * (50 + n))
        for n in range(80)
    ]
    edge_cases = [
        (None, generate_text(60, 1)),
        (100, None),
        (101, ""),
        (102, generate_text(300_000, 1)),
        rows[0],
        rows[1],
    ]
    docs_df = documents(spark, rows + edge_cases)
    label_rows = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (100, None),
        (101, 7),
        (999, 0),
        (1, 1),
    ]
    model = quality.train_quality_model(
        docs_df, labels(spark, label_rows), max_training_rows=40
    )
    scores = quality.score_quality(docs_df, model).select("doc_id", "score").collect()
    assert len(scores) == 86 and len(set(scores)) == 84
    assert 0 <= dict(scores)[100] == dict(scores)[101] <= 1
    filtered_df = quality.filter_by_quality(docs_df.filter("doc_id < 80"), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, *range(1, 80, 2)]


def test_empty_and_single_class_training_data(spark):
    docs_df = documents(spark, [(1, "text")])
    empty_df = documents(spark, [])
    untrained_model = quality.train_quality_model(empty_df, labels(spark, []))
    assert quality.score_quality(docs_df, untrained_model).first().score == 0.5
    assert quality.score_quality(empty_df, untrained_model).collect() == []
    single_class_model = quality.train_quality_model(docs_df, labels(spark, [(1, 0)]))
    assert quality.filter_by_quality(docs_df, single_class_model).collect() == []
