"""Parse the app's page log into user-device identities and search events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tagloom.functions.columns import first_matching_label
from tagloom.functions.devices import SEARCH_ITEM_TYPE, os_family, search_keyword
from tagloom.functions.text import ANONYMOUS_UID
from tagloom.operators.joins import with_watermark
from tagloom.operators.messages import (
    Field,
    fingerprint,
    is_object_field,
    long,
    may_contain_sql,
    parse_messages,
    require_readable,
    filter_valid_records,
    text,
)

DEVICE_ATTRIBUTES = ("os", "ch", "md", "ba")

# Fields of ``common`` that may differ between duplicate deliveries of the same event.
SESSION_KEYS = ("sid", "mid", "is_new")

# Messages that match on these columns are duplicates. ``device_hash`` covers the remaining device
# fields, and only needs to distinguish messages that match on all the other keys.
EVENT_DEDUP_KEYS = ("uid", "ts", *DEVICE_ATTRIBUTES, "search_item", "device_hash")

IDENTITY_ERROR_RULES = {"unreadable": "NOT readable", "no_common": "NOT has_common"}
EVENT_ERROR_RULES = {
    **IDENTITY_ERROR_RULES,
    "no_os": "os IS NULL",
    "empty_uid": "uid = ''",
}


def parse_log(log: DataFrame, **fields: Field) -> DataFrame:
    """Add ``readable``, ``has_common``, ``uid``, the event time ``ts`` and the named fields.

    Messages without a valid event time fall back to their ingestion time.
    """
    parsed = parse_messages(
        log,
        has_common=is_object_field("common"),
        uid=text("common.uid"),
        ts=long("ts"),
        **fields,
    )
    return parsed.withColumn("ts", expr("coalesce(ts, ingest_ms)"))


def parse_identities(log: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each message's device id, user id and timestamp, adding any validation ``fault``.

    With ``strict``, a malformed message fails the job instead.
    """
    parsed = parse_log(log, mid=text("common.mid"))
    if strict:
        parsed = require_readable(parsed)
    fault = first_matching_label(IDENTITY_ERROR_RULES)
    return parsed.select("seq", "mid", "uid", "ts", fault.alias("fault"), "value")


def parse_events(log: DataFrame) -> DataFrame:
    """Parse messages into device and search events with any ``fault``, keeping duplicates."""
    parsed = parse_log(
        log,
        device_hash=fingerprint("common", ignoring=(*SESSION_KEYS, "os")),
        item=text("page.item"),
        item_type=text("page.item_type"),
        **{name: text(f"common.{name}") for name in DEVICE_ATTRIBUTES},
    )
    return parsed.withColumns(
        {
            "fault": first_matching_label(EVENT_ERROR_RULES),
            "uid": coalesce("uid", lit(ANONYMOUS_UID)),
            "os": os_family("os"),
            "search_item": search_keyword("item", "item_type"),
        }
    ).selectExpr("seq", "ingest_ms", *EVENT_DEDUP_KEYS, "fault", "value")


def search_sends(log: DataFrame) -> DataFrame:
    """Return valid search messages, prefiltering to avoid parsing those that cannot match."""
    candidates = log.filter(may_contain_sql(SEARCH_ITEM_TYPE))
    return filter_valid_records(parse_events(candidates)).filter(
        "search_item IS NOT NULL"
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate a batch of events, keeping the lowest ``seq`` of each."""
    deduped = events.groupBy(*EVENT_DEDUP_KEYS).agg(F.min("seq").alias("seq"))
    return deduped.selectExpr("seq", "* EXCEPT (seq, device_hash)")


def dedupe_event_stream(
    events: DataFrame, state_ttl_ms: int | None = None
) -> DataFrame:
    """Deduplicate a stream of events.

    With ``state_ttl_ms``, an event's state expires that long after ingestion. This bounds the state
    without dropping late events, but a duplicate that arrives after expiry is emitted again.
    """
    if state_ttl_ms is None:
        return events.dropDuplicates(list(EVENT_DEDUP_KEYS))
    watermarked = with_watermark(events, "ingest_ms", state_ttl_ms, "arrived_at")
    return watermarked.dropDuplicatesWithinWatermark(list(EVENT_DEDUP_KEYS))
