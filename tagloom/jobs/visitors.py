"""Page log jobs: events, cumulative profiles and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.broadcasts import as_lookup
from tagloom.plans import behavior, identity, page_log
from tagloom.plans.age_model import PRODUCTION_WEIGHTS, Weights
from tagloom.shop import Shop
from tagloom.sources.inputs import Inputs, Source
from tagloom.sources.outputs import Outputs, Target


def device_events(spark: SparkSession, source: Source) -> DataFrame:
    """Parse page log messages into deduplicated device and search events per visitor."""
    return Shop(spark, source).events


def running_user_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each event with the visitor's cumulative page views and devices as of its arrival."""
    return behavior.build_running_profiles(
        Shop(spark, Inputs.of(source).in_arrival_order()).events
    )


def behavior_scores_backfill(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    weights: Weights = PRODUCTION_WEIGHTS,
) -> DataFrame:
    """Backfill each visitor's cumulative profile per two-minute window, with twelve age scores.

    All anonymous traffic shares one profile, so its rows list every search term ever entered by a
    logged-out visitor.
    """
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    valid_events = outputs.set_faults_aside(
        "page_events", page_log.parse_events(shop.log)
    )
    history = behavior.build_profile_history(
        page_log.dedupe_events(valid_events), as_lookup(shop.intents)
    )
    return outputs.write("behavior_scores", behavior.score_profiles(history, weights))


def anonymous_attribution(
    spark: SparkSession,
    source: Source,
    *,
    within_ms: int = identity.ATTRIBUTION_WINDOW_MS,
) -> DataFrame:
    """Attribute each anonymous page view to the same device's logged-in user nearest in time."""
    return identity.attribute_anonymous_views(Shop(spark, source).identities, within_ms)


def identity_clusters(
    spark: SparkSession,
    source: Source,
    *,
    max_users_per_device: int = identity.MAX_USERS_PER_DEVICE,
) -> DataFrame:
    """Cluster accounts linked by shared devices to identify households and secondary accounts."""
    return identity.cluster_accounts(
        Shop(spark, source).identities, max_users_per_device
    )
