"""Streaming jobs that derive tags from self-reported user data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.encoding import decode_json
from tagloom.functions.times import UTC, today
from tagloom.operators.joins import FAN_OUT
from tagloom.periods import DEFAULT_YEAR
from tagloom.plans import user_tags, users
from tagloom.shop import Shop
from tagloom.sources.console import print_rows
from tagloom.sources.inputs import Source
from tagloom.sources.outputs import Outputs, Target
from tagloom.streaming.runner import (
    StreamingQueryGroup,
    foreach_batch_writer,
    make_upsert_handler,
    drop_invalid_records,
)


class UserTagPipeline:
    """Joins user and supplementary records as they arrive, and publishes each pair's tags."""

    name = "user_tags"

    def __init__(
        self,
        shop: Shop,
        outputs: Outputs,
        year: int | Column,
        time_zone: str,
        fan_out: int,
        echo: int,
    ):
        feed = shop.stream("cdc_feed")
        self._tags = user_tags.user_tags(
            drop_invalid_records(
                users.parse_users(feed, shop.inputs.birthdays), "users"
            ),
            drop_invalid_records(users.parse_supplements(feed), "supplements"),
            year,
            time_zone,
            fan_out,
        )
        self._topic = outputs.topic(self.name)
        self._echo = echo

    def start(self, queries: StreamingQueryGroup) -> None:
        """Start or resume the pipeline's streaming query."""
        queries.start(self.name, foreach_batch_writer(self._tags, self._publish))

    def published(self) -> DataFrame:
        """Read all tag rows published to the topic."""
        return decode_json(self._topic.read(self._tags.sparkSession), self._tags.schema)

    def _publish(self, tags: DataFrame, batch_id: int) -> None:
        self._topic.publish(user_tags.serialize_tags(tags), batch_id)
        print_rows(tags, self.name, self._echo)


def resolve_reference_year(year: int, time_zone: str, follow: bool) -> int | Column:
    """Return ``year``, or a column that evaluates to the current year if ``follow`` is set."""
    return F.year(today(time_zone)) if follow else year


def user_tags_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    year: int = DEFAULT_YEAR,
    time_zone: str = UTC,
    fan_out: int = FAN_OUT,
    echo: int = 0,
    follow: bool = False,
) -> DataFrame:
    """Publish demographic tags as JSON once the user and supplementary records have both arrived.

    A record that is 20 seconds or more out of order may go unmatched; the backfill recovers it.
    Ages are computed as of ``year``, or the current year with ``follow``. ``fan_out`` spreads a hot
    user key across tasks, and ``echo`` is the number of rows to print per micro-batch.
    """
    outputs = Outputs.of(spark, target)
    reference_year = resolve_reference_year(year, time_zone, follow)
    pipeline = UserTagPipeline(
        Shop(spark, source), outputs, reference_year, time_zone, fan_out, echo
    )
    with StreamingQueryGroup(outputs, follow) as queries:
        pipeline.start(queries)
    return pipeline.published()


def zodiac_tag_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    database_table: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update a user's stored zodiac sign as soon as they change their birthday.

    With ``database_table``, each micro-batch also upserts its users' rows into that table.
    """
    shop = Shop(spark, source)
    outputs = Outputs.of(spark, target)
    parsed_users = users.parse_users(shop.stream("cdc_feed"), shop.inputs.birthdays)
    zodiac_tags = users.with_zodiac_tag(
        drop_invalid_records(parsed_users, "users")
    ).selectExpr("id AS uid", "birthday", "constellation", "ts_ms", "seq")
    table = outputs.keyed_table(
        "live_zodiac_tags", zodiac_tags.schema, ["uid"], ["ts_ms", "seq"]
    )
    upsert = make_upsert_handler(
        table, shop.inputs, database_table, ["uid", "constellation"]
    )
    with StreamingQueryGroup(outputs, follow) as queries:
        queries.start("zodiac_tags", foreach_batch_writer(zodiac_tags, upsert))
    return table.read().drop("seq")
