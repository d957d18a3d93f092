"""Machine learning jobs for tag prediction, audience building and weight tuning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.learning import age_weights, lookalikes, tastes
from tagloom.learning.classifier import (
    Classifier,
    label_probability,
    compute_holdout_accuracy,
    fit_and_predict,
    top_prediction,
)
from tagloom.periods import DEFAULT_RUN_DATE
from tagloom.plans import age
from tagloom.shop import Shop
from tagloom.sources.inputs import Source, read_table
from tagloom.sources.outputs import Outputs, Target


def _predict_probabilities(
    shop: Shop, labels: DataFrame, model_path: str, reuse_model: bool
) -> DataFrame:
    pretrained = Classifier.load(shop.spark, model_path) if reuse_model else None
    classifier, users = fit_and_predict(shop.table("user_actions"), labels, pretrained)
    if not reuse_model:
        classifier.save(shop.spark, model_path)
    return users


def _publish(outputs: Outputs, name: str, predictions: DataFrame) -> DataFrame:
    written = outputs.write(name, predictions)
    outputs.log(name, **compute_holdout_accuracy(written))
    return written


def learned_age_band(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    reuse_model: bool = False,
) -> DataFrame:
    """Train an age band classifier on shopping actions, score users and log holdout accuracy.

    The model is saved under the target path. Set ``reuse_model`` to load it instead of training.
    """
    shop = Shop(spark, source, run_date)
    outputs = Outputs.of(spark, target)
    labels = age.select_known_adults(shop.current_users).withColumnRenamed(
        "age_group", "label"
    )
    users = _predict_probabilities(
        shop, labels, outputs.path("models", "age_band"), reuse_model
    )
    predictions = users.withColumn("best", top_prediction()).select(
        "uid", "split", "label", "best.predicted", "best.confidence"
    )
    return _publish(outputs, "learned_age_bands", predictions)


def learned_gender(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    reuse_model: bool = False,
) -> DataFrame:
    """Train a classifier to predict declared gender from shopping actions; log holdout accuracy.

    The model is saved under the target path. Set ``reuse_model`` to load it instead of training.
    """
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    labels = shop.current_users.filter("gender IN ('F', 'M')").selectExpr(
        "uid", "gender AS label"
    )
    users = _predict_probabilities(
        shop, labels, outputs.path("models", "gender"), reuse_model
    )
    predictions = users.select(
        "uid", "split", "label", label_probability("F", untrained=0.5).alias("p_female")
    ).withColumn("predicted", expr("IF(p_female >= 0.5, 'F', 'M')"))
    return _publish(outputs, "learned_genders", predictions)


def taste_clusters(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    clusters: int = tastes.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster users by category preference and write the assignments and centroids."""
    assignments, centroids = tastes.cluster_user_preferences(
        read_table(spark, source, "user_actions"), clusters
    )
    outputs = Outputs.of(spark, target)
    outputs.write("taste_centres", centroids)
    return outputs.write("taste_clusters", assignments)


def lookalike_audience(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    category: str = lookalikes.SEED_CATEGORY,
) -> DataFrame:
    """Rank users by similarity to a category's buyers and write the top decile."""
    ranked = lookalikes.rank_lookalikes(
        read_table(spark, source, "user_actions"), category
    )
    audience = ranked.filter("selected").select("uid", "score", "place")
    Outputs.of(spark, target).write("lookalikes", audience)
    return ranked


def age_weight_tuning(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Tune the age model's six dimension weights on users with a known birth year."""
    shop = Shop(spark, source, run_date)
    tuned_weights = age_weights.tune_weights(shop.age_coefficients, shop.current_users)
    return Outputs.of(spark, target).write_for_date(
        "age_weights", tuned_weights, run_date
    )
