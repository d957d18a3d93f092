"""Identity resolution: anonymous page view attribution and account clustering by shared device."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.functions.text import ANONYMOUS_UID, parse_user_id
from tagloom.operators.graphs import connected_components
from tagloom.operators.timeline import RunningMax, LastNonNull, Timeline
from tagloom.periods import MINUTE_MS
from tagloom.session import materialize

ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

# Devices with more users than this are treated as public and are not used to link accounts.
MAX_USERS_PER_DEVICE = 5


def attribute_anonymous_views(
    identities: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Attribute each anonymous view to the user logged in on its device closest in time, if any.

    Ties are broken by the earlier timestamp, then the lower ``seq``.
    """
    views = identities.selectExpr(
        "*", f"coalesce(uid, '') IN ('', '{ANONYMOUS_UID}') AS anonymous"
    )
    # Invert ``seq`` so that the max struct is the latest login, with ties going to the lowest ``seq``.
    login = expr(
        "IF(NOT anonymous AND mid != '', struct(ts, ~seq AS first_sent, uid), NULL)"
    )
    timeline = Timeline.of(views, ["mid"], ["ts", "anonymous", "seq"]).running(
        before=RunningMax(login), after=LastNonNull(login, backward=True)
    )
    gap_before = "try_subtract(ts, before.ts)"
    gap_after = "try_subtract(after.ts, ts)"
    nearest_login_sql = (
        f"CASE WHEN {gap_before} <= least({gap_after}, {window_ms}) THEN before"
        f" WHEN {gap_after} <= {window_ms} THEN after END"
    )
    return (
        timeline.rows.filter("anonymous")
        .withColumn("winner", expr(nearest_login_sql))
        .selectExpr("seq", "mid", "ts", "winner.uid AS uid", "winner.ts - ts AS gap_ms")
    )


def cluster_accounts(
    identities: DataFrame, max_users_per_device: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Cluster known users into connected components of accounts that share private devices."""
    user_devices = materialize(
        identities.select(parse_user_id("uid").alias("uid"), "mid")
        .filter("uid IS NOT NULL")
        .distinct()
    )
    private_devices = materialize(
        user_devices.filter("mid != ''")
        .groupBy("mid")
        .agg(expr("min(uid) AS owner"), expr("count(*) AS sharers"))
        .filter(f"sharers <= {max_users_per_device}")
    )
    # Link each user to one representative per device to connect them without generating all pairs.
    edges = user_devices.join(private_devices.filter("sharers > 1"), "mid").selectExpr(
        "uid AS a", "owner AS b"
    )
    device_counts = (
        user_devices.selectExpr("uid", "0 AS owned")
        .unionByName(private_devices.selectExpr("owner AS uid", "1 AS owned"))
        .groupBy("uid")
        .agg(expr("sum(owned) AS owned"))
    )
    members = materialize(
        device_counts.join(
            connected_components(edges), expr("uid = node"), "left"
        ).selectExpr("uid", "owned", "coalesce(component, uid) AS component")
    )
    clusters = members.groupBy("component").agg(
        expr("min(uid) AS cluster_id"),
        expr("count(*) AS users"),
        expr("sum(owned) AS devices"),
    )
    # Materialize the aggregate so that Spark's skew join handling can split a very large cluster.
    return members.join(materialize(clusters), "component").select(
        "uid", "cluster_id", "users", "devices"
    )
