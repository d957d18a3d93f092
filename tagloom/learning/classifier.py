"""Logistic regression classifier that predicts a label from a user's shopping actions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    map_from_arrays,
    size,
    try_element_at,
    when,
)

from tagloom.functions.columns import typed_literal, first_matching_label, map_lookup
from tagloom.learning.features import (
    Vocabulary,
    repartition_deterministically,
    build_shopping_features,
    count_signals,
)
from tagloom.session import materialize
from tagloom.sources import files

# Users whose ID is divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5
HOLDOUT_CONDITION = f"uid % {HOLDOUT_MODULUS} = 0"


@dataclass(frozen=True)
class Classifier:
    """A trained model with its vocabulary and class labels.

    ``model`` is None if the training data had fewer than two classes.
    """

    vocabulary: Vocabulary
    labels: Sequence[str]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, examples: DataFrame, vocabulary: Vocabulary) -> "Classifier":
        """Train on examples with a ``features`` vector and a low-cardinality string ``label``."""
        label_counts = dict(examples.groupBy("label").count().collect())
        labels = sorted(label_counts)
        if len(labels) < 2:
            return cls(vocabulary, labels, None)
        label_index = map_lookup(
            "label", {label: i for i, label in enumerate(labels)}, "double"
        )
        indexed = repartition_deterministically(
            examples.withColumn("label", label_index), sum(label_counts.values())
        )
        estimator = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4)
        return cls(vocabulary, labels, estimator.fit(indexed))

    def predict(self, users: DataFrame) -> DataFrame:
        """Add ``chances``, a map from label to probability, to users with ``features``."""
        if self.model is None:
            constant_probabilities = typed_literal(
                dict.fromkeys(self.labels, 1.0), "map<string, double>"
            )
            return users.withColumn("chances", constant_probabilities)
        labels = typed_literal(list(self.labels), "array<string>")
        probabilities = map_from_arrays(labels, vector_to_array("probability"))
        return self.model.transform(users).select(
            *users.columns, probabilities.alias("chances")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, vocabulary and labels under ``path`` for later scoring."""
        if self.model is not None:
            self.model.write().overwrite().save(files.join(path, "model"))
        self.vocabulary.table.write.mode("overwrite").parquet(
            files.join(path, "vocabulary")
        )
        files.write_text(
            spark, files.join(path, "labels.json"), json.dumps(self.labels)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by :meth:`save`."""
        labels = json.loads(files.read_text(spark, files.join(path, "labels.json")))
        model = (
            LogisticRegressionModel.load(files.join(path, "model"))
            if len(labels) > 1
            else None
        )
        return cls(
            Vocabulary.of(spark.read.parquet(files.join(path, "vocabulary"))),
            labels,
            model,
        )


def with_labels(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each user's ``label``, if any, and their ``split``: train, test or unlabeled."""
    split = first_matching_label(
        {"unlabeled": "label IS NULL", "test": HOLDOUT_CONDITION}, otherwise="train"
    )
    return materialize(users.join(labels, "uid", "left").withColumn("split", split))


def fit_and_predict(
    actions: DataFrame, labels: DataFrame, pretrained: Classifier | None = None
) -> tuple[Classifier, DataFrame]:
    """Score all active users, fitting a new classifier unless ``pretrained`` is given."""
    counts = materialize(count_signals(actions))
    vocabulary = pretrained.vocabulary if pretrained else Vocabulary.of(counts)
    users = with_labels(build_shopping_features(counts, vocabulary), labels)
    classifier = pretrained or Classifier.fit(
        users.filter("split = 'train'"), vocabulary
    )
    return classifier, classifier.predict(users)


def label_probability(label: str, untrained: float) -> Column:
    """Return the probability of ``label``, or ``untrained`` if the training set was empty."""
    probability = coalesce(try_element_at("chances", lit(label)), lit(0.0))
    return when(size("chances") > 0, probability).otherwise(untrained)


def top_prediction() -> Column:
    """Return a struct of the highest probability (``confidence``) and its label (``predicted``)."""
    to_struct_sql = "e -> struct(e.value AS confidence, e.key AS predicted)"
    return expr(f"array_max(transform(map_entries(chances), {to_struct_sql}))")


def compute_holdout_accuracy(predictions: DataFrame) -> dict[str, int | float | None]:
    """Return the number of ``test_users`` and the prediction ``accuracy`` on the test split."""
    metrics = ("count(*) AS test_users", "avg(int(predicted <=> label)) AS accuracy")
    return predictions.filter("split = 'test'").selectExpr(*metrics).first().asDict()
