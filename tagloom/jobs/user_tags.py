"""Demographic tag jobs: backfill, upsert, publishing and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.times import UTC
from tagloom.operators.compare import compare_row_counts
from tagloom.periods import DAY_MS, DEFAULT_RUN_DATE, DEFAULT_YEAR, epoch_day
from tagloom.plans import changes, monitoring, user_tags, users
from tagloom.session import materialize, run_concurrently
from tagloom.shop import Shop
from tagloom.sources.inputs import Inputs, Source
from tagloom.sources.outputs import Outputs, Target
from tagloom.sources.topics import MAX_MESSAGE_BYTES

FIRST_LOAD_BEFORE = date(2025, 4, 10)


def user_tags_backfill(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    year: int = DEFAULT_YEAR,
    time_zone: str = UTC,
) -> DataFrame:
    """Backfill all demographic tag rows from the stored change feed."""
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    parsed_users = users.parse_users(shop.feed, shop.inputs.birthdays)
    parsed_supplements = users.parse_supplements(shop.feed)
    records = run_concurrently(
        spark,
        lambda: outputs.set_faults_aside("user_records", parsed_users),
        lambda: outputs.set_faults_aside("user_sup_records", parsed_supplements),
    )
    return outputs.write("user_tags", user_tags.user_tags(*records, year, time_zone))


def tag_table_upsert(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    year: int = DEFAULT_YEAR,
    first_load_before: date = FIRST_LOAD_BEFORE,
    from_seq: int | None = None,
) -> DataFrame:
    """Upsert tags into a table that keeps the latest row for each user.

    If the table does not exist yet, the initial load uses the records ingested before
    ``first_load_before``. Tag rows produced by later records are then merged in. With ``from_seq``,
    an existing table is updated only for users with a record at or after that sequence number.
    """
    inputs = Inputs.of(source).in_arrival_order(from_seq is not None)
    records = Shop(spark, inputs).tag_records
    latest_tags = user_tags.newest_tags(*records, year)
    table = Outputs.of(spark, target).keyed_table(
        "current_tags", latest_tags.schema, ["user_id"], user_tags.TAG_ORDER
    )
    if not table.store.batches():
        initial_load_filter = f"ingest_ms < {epoch_day(first_load_before) * DAY_MS}"
        table.merge(
            user_tags.newest_tags(
                *(df.filter(initial_load_filter) for df in records), year
            )
        )
    elif from_seq is not None:
        latest_tags = user_tags.newest_tags(
            *user_tags.filter_changed_users(*records, from_seq), year
        )
    table.merge(latest_tags.join(table.read(), ["user_seq", "sup_seq"], "left_anti"))
    return table.read().selectExpr("user_id", "* EXCEPT (user_id)")


def tag_table_publish(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    max_message_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Publish each user's current tags as one JSON message, to bootstrap new consumers.

    Publishing to a topic directory is idempotent per run date, so retries add no duplicates.
    Oversized messages are quarantined. Returns the topic contents as read by a consumer.
    """
    outputs = Outputs.of(spark, target)
    current_tags = user_tags.newest_tags(
        *Shop(spark, source).tag_records, run_date.year
    )
    messages = materialize(
        user_tags.serialize_tags(current_tags.drop("user_seq", "sup_seq"))
    )
    within_limit = f"octet_length(value) <= {max_message_bytes}"
    outputs.write_for_date(
        "oversized_tag_messages", messages.filter(f"NOT {within_limit}"), run_date
    )
    topic = outputs.topic("current_tags")
    topic.publish(messages.filter(within_limit), batch=epoch_day(run_date))
    return user_tags.summarize_tag_messages(topic.read(spark))


def user_join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List untagged users whose user and supplement records miss the 30-minute join window."""
    shop = Shop(spark, source)
    return user_tags.find_untagged_users(shop.user_records, shop.supplement_records)


def user_tags_latest(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_YEAR,
    time_zone: str = UTC,
) -> DataFrame:
    """Tag every current user from their latest records, without applying a join window."""
    shop = Shop(spark, source)
    records = (shop.user_changes, shop.supplement_records)
    return user_tags.build_latest_tags(*records, year, time_zone)


def tag_quality_report(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count the missing, invalid, duplicate and conflicting values of each demographic tag."""
    report = monitoring.tag_quality(Shop(spark, source, run_date).user_tags)
    return Outputs.of(spark, target).write_for_date("tag_quality", report, run_date)


def tag_drift_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    max_distance: float = monitoring.MAX_DISTANCE,
) -> DataFrame:
    """Flag days when the distribution of published tag values drifts from the previous week."""
    drift = monitoring.tag_drift(Shop(spark, source, run_date).user_tags, max_distance)
    return Outputs.of(spark, target).write("tag_drift", drift)


def layered_direct_reconcile(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Reconcile tags built through persisted raw, typed and tag layers with a direct build."""
    shop = Shop(spark, source, run_date)
    outputs = Outputs.of(spark, target)
    tag_dfs = run_concurrently(
        spark, lambda: shop.user_tags, lambda: _build_layered_tags(shop, outputs)
    )
    row_counts = materialize(
        compare_row_counts(*tag_dfs, ("direct_rows", "layered_rows"))
    )
    outputs.write("layers/differences", monitoring.find_unmatched_rows(row_counts))
    return monitoring.reconcile_by_day(row_counts)


def _build_layered_tags(shop: Shop, outputs: Outputs) -> DataFrame:
    raw = outputs.write(
        "layers/raw", changes.routed(shop.feed).drop("table_name"), ["route"]
    )
    user_records = users.user_records(
        raw.filter(f"route = '{changes.USER_TABLE}'"), shop.inputs.birthdays
    )
    supplements = users.supplement_records(
        raw.filter(f"route = '{changes.SUPPLEMENT_TABLE}'")
    )
    typed_records = run_concurrently(
        shop.spark,
        lambda: outputs.write("layers/users", user_records),
        lambda: outputs.write("layers/supplements", supplements),
    )
    return outputs.write(
        "layers/tags", user_tags.user_tags(*typed_records, shop.run_date.year)
    )
