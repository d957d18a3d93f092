"""Streaming jobs over the page log: identity extraction and cumulative, scored visitor profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, unix_millis

from tagloom.functions.encoding import decode_json, encode_json
from tagloom.functions.times import window_end
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.latest import get_latest_per_key
from tagloom.operators.messages import filter_valid_records
from tagloom.plans import behavior, page_log
from tagloom.plans.age_model import PRODUCTION_WEIGHTS, Weights
from tagloom.session import materialize, run_concurrently
from tagloom.shop import Shop
from tagloom.sources.console import print_rows
from tagloom.sources.inputs import Source, read_stream
from tagloom.sources.outputs import Outputs, Target
from tagloom.sources.topics import FolderTopic
from tagloom.streaming.runner import (
    StreamingQueryGroup,
    foreach_batch_writer,
    drop_invalid_records,
)


class BehaviorPipeline:
    """Maintains every visitor's profile and publishes the changed ones each trigger interval.

    Profiles are stored as one row per attribute value, so a high-volume visitor's search terms are
    distributed across tasks and each is written once. They are collected into an array only for
    the published message.
    """

    name = "behavior_scores"

    def __init__(
        self,
        shop: Shop,
        outputs: Outputs,
        weights: Weights,
        echo: int,
        period_ms: int = behavior.SNAPSHOT_INTERVAL_MS,
        resend_limit_ms: int | None = None,
    ):
        valid_events = drop_invalid_records(
            page_log.parse_events(shop.stream("page_log")), "page_log"
        )
        events = page_log.dedupe_event_stream(valid_events, resend_limit_ms)
        self._events = events.select("uid", *behavior.PROFILE_SET_COLUMNS)
        self._intents = broadcast_if_small(shop.intents)
        self._weights = weights
        self._period_ms = period_ms
        self._echo = echo
        self._spark, self._topic = outputs.spark, outputs.topic(self.name)
        attribute_counts = behavior.count_attribute_values(self._events)
        self._schema = self._snapshots(attribute_counts).schema
        self._sightings = outputs.keyed_table(
            "live_profiles",
            attribute_counts.schema,
            behavior.ATTRIBUTE_COUNT_KEYS,
            ["events"],
        )

    def start(self, streams: StreamingQueryGroup) -> None:
        """Start or resume the streaming query."""
        streams.start(
            self.name,
            foreach_batch_writer(self._events, self._publish),
            self._period_ms,
        )

    def published(self) -> DataFrame:
        """Return the latest published snapshot for each visitor."""
        snapshots = decode_json(self._topic.read(self._spark), self._schema)
        # Pack the fields into a struct so the ordering key is shuffled once, not once per field.
        packed = snapshots.selectExpr("uid", "struct(* EXCEPT (uid)) AS snapshot")
        return get_latest_per_key(packed, ["uid"], ["snapshot.pv"]).select(
            "uid", "snapshot.*"
        )

    def _publish(self, events: DataFrame, batch_id: int) -> None:
        stored_counts = self._sightings.look_up(events, before=batch_id)
        merged_counts = materialize(
            behavior.merge_attribute_counts(
                stored_counts, behavior.count_attribute_values(events)
            )
        )
        snapshots = self._snapshots(merged_counts)
        run_concurrently(
            self._spark,
            lambda: self._sightings.merge(
                merged_counts.filter("changed").drop("changed"), batch_id
            ),
            lambda: self._topic.publish(encode_json(snapshots), batch_id),
        )
        print_rows(snapshots, self.name, self._echo)

    def _snapshots(self, attribute_counts: DataFrame) -> DataFrame:
        period_end = window_end(unix_millis(current_timestamp()), self._period_ms)
        profiles = behavior.assemble_profiles(attribute_counts, self._intents)
        windowed_profiles = profiles.withColumn("window_end", period_end)
        return behavior.score_profiles(windowed_profiles, self._weights)


def behavior_scores_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    weights: Weights = PRODUCTION_WEIGHTS,
    period_ms: int = behavior.SNAPSHOT_INTERVAL_MS,
    resend_limit_ms: int | None = None,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Publish each active visitor's cumulative profile and twelve age scores every two minutes.

    Events are deduplicated no matter how late a duplicate arrives, so state grows without bound
    unless ``resend_limit_ms`` sets the maximum delay between an event and its duplicates.
    """
    outputs = Outputs.of(spark, target)
    pipeline = BehaviorPipeline(
        Shop(spark, source), outputs, weights, echo, period_ms, resend_limit_ms
    )
    with StreamingQueryGroup(outputs, follow) as streams:
        pipeline.start(streams)
    return pipeline.published()


def log_identity_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    strict: bool = False,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Extract the device id, user id and timestamp from each log message.

    Invalid messages are stored separately. With ``strict``, a malformed message fails the job
    instead.
    """
    outputs = Outputs.of(spark, target)
    parsed = page_log.parse_identities(read_stream(spark, source, "page_log"), strict)
    routed = parsed.withColumns(
        {
            "route": expr("IF(fault IS NULL, 'identities', 'skipped')"),
            "value": expr("IF(fault IS NULL, NULL, value)"),
        }
    )
    sink = FolderTopic(outputs.path("log_identities"), routed.schema)
    with StreamingQueryGroup(outputs, follow) as streams:
        streams.start("log_identities", sink.stream_writer(routed))
        streams.echo("log_identities", filter_valid_records(parsed), echo)
    return (
        sink.read(spark)
        .filter("route = 'identities'")
        .select("seq", "mid", "uid", "ts")
    )
