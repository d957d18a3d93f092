"""K-means clustering of users by preference: their share of actions in each category."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit

from tagloom.functions.columns import map_lookup
from tagloom.learning.features import (
    Vocabulary,
    repartition_deterministically,
    sparse_vector,
)
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.session import materialize

NUM_CLUSTERS = 8
_SEED = 1


def cluster_user_preferences(
    actions: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Return each user's cluster and squared distance to its centroid, and centroids by category.

    All categories are used, but preference vectors are sparse: they store only the categories a
    user has interacted with.
    """
    counts = materialize(
        actions.filter("uid IS NOT NULL AND category IS NOT NULL")
        .groupBy("uid", col("category").alias("signal"))
        .agg(count_distinct("action_id").alias("count"))
    )
    assignments = materialize(_assign_clusters(counts, num_clusters))
    cluster_sizes = dict(assignments.groupBy("cluster").count().collect())
    preferences = counts.join(assignments, "uid").selectExpr(
        "uid", "actions", "cluster", "signal AS category", "count / actions AS share"
    )
    cluster_key = col("cluster").cast("string")
    centroids = materialize(
        preferences.groupBy("cluster", "category").agg(
            (F.sum("share") / map_lookup(cluster_key, cluster_sizes, "bigint")).alias(
                "centre"
            )
        )
    )
    # A category with no actions contributes centre^2, which the squared norm already includes.
    squared_norms = dict(
        centroids.groupBy("cluster").agg(expr("sum(centre * centre)")).collect()
    )
    distance = expr("sum(share * (share - 2 * centre))") + map_lookup(
        cluster_key, squared_norms, "double"
    )
    users = (
        preferences.join(broadcast_if_small(centroids), ["cluster", "category"])
        .groupBy("uid", "actions", "cluster")
        .agg(greatest(distance, lit(0.0)).alias("distance"))
    )
    return users, centroids


def _assign_clusters(counts: DataFrame, num_clusters: int) -> DataFrame:
    vocabulary = Vocabulary.of(counts)
    shares = "transform(shown.count, count -> count / actions)"
    features = sparse_vector(vocabulary.size, "shown.index", shares)
    users = materialize(
        vocabulary.per_user(counts, "sum(count)").select(
            "uid", "actions", features.alias("features")
        )
    )
    if not vocabulary.size:
        return users.selectExpr("uid", "actions", "0 AS cluster")
    estimator = KMeans(
        k=num_clusters, seed=_SEED, maxIter=20, tol=1e-3, predictionCol="cluster"
    )
    model = estimator.fit(repartition_deterministically(users, users.count()))
    return model.transform(users).drop("features")
