"""Lookalike modelling: rank users by behavioural similarity to a category's buyers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tagloom.learning.classifier import Classifier, label_probability, with_labels
from tagloom.learning.features import Vocabulary, build_shopping_features, count_signals
from tagloom.operators.statistics import with_row_number
from tagloom.session import materialize

SEED_CATEGORY = "珠宝"
SELECTION_DIVISOR = 10

_MEMBER_LABEL = "member"


def rank_lookalikes(actions: DataFrame, category: str = SEED_CATEGORY) -> DataFrame:
    """Rank users outside the seed audience (a category's buyers) by predicted similarity to it.

    Held-out buyers are included among the candidates, so their ranks measure ranking quality.
    Actions in the seed category are excluded from the features to prevent label leakage.
    """
    in_category = col("category").eqNullSafe(category)
    buyers = (
        actions.filter(in_category)
        .filter("action = 'purchase'")
        .selectExpr("uid", "'buyer' AS label")
        .distinct()
    )
    counts = materialize(count_signals(actions, counted=~in_category))
    vocabulary = Vocabulary.of(counts)
    users = with_labels(build_shopping_features(counts, vocabulary), buyers)
    seed_label = expr(f"IF(split = 'train', '{_MEMBER_LABEL}', 'other')")
    classifier = Classifier.fit(users.withColumn("label", seed_label), vocabulary)

    candidates = users.filter("split != 'train'")
    audience_size = math.ceil(candidates.count() / SELECTION_DIVISOR)
    scored = classifier.predict(candidates).select(
        "uid",
        expr("split = 'test' AS hidden_buyer"),
        label_probability(_MEMBER_LABEL, 0.0).alias("score"),
    )
    ranked = with_row_number(
        scored.withColumn("rank", -col("score")), [], ["rank", "uid"], "place"
    )
    return ranked.drop("rank").withColumn("selected", col("place") <= audience_size)
