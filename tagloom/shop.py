"""Central definitions of the derived tables that multiple jobs share."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.broadcasts import as_lookup
from tagloom.operators.latest import get_latest_per_key
from tagloom.operators.messages import filter_valid_records
from tagloom.periods import DEFAULT_RUN_DATE, Lookback
from tagloom.plans import (
    actions,
    age,
    dimensions,
    gender,
    heights,
    measurements,
    orders,
    page_log,
    profiles,
    user_tags,
    users,
)
from tagloom.plans.age_model import PRODUCTION_WEIGHTS, SOCIAL, Weights
from tagloom.session import materialize, materialize_all, run_concurrently
from tagloom.sources.inputs import (
    Inputs,
    Source,
    read_messages,
    read_stream,
    read_table,
)
from tagloom.sources.records import read_records
from tagloom.sources.topics import create_inline_messages

# Maps each record type that can be stored pre-parsed to its source topic.
RECORD_TOPICS = {
    **dict.fromkeys(
        ("users", "user_changes", "supplements", "orders", "details"), "cdc_feed"
    ),
    "sends": "page_log",
}


class Shop:
    """The shop's datasets as of a run date, built lazily and reused."""

    def __init__(
        self, spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
    ):
        self.spark = spark
        self.inputs = Inputs.of(source)
        self.run_date = run_date
        self.lookback = Lookback(run_date)

    def table(self, name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        return read_table(self.spark, self.inputs, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return read_stream(self.spark, self.inputs, name)

    @cached_property
    def feed(self) -> DataFrame:
        """Raw CDC feed messages, read as a batch."""
        return read_messages(self.spark, self.inputs, "cdc_feed")

    @cached_property
    def log(self) -> DataFrame:
        """Raw page log messages, read as a batch."""
        return read_messages(self.spark, self.inputs, "page_log")

    def parsed(self, record_type: str, messages: DataFrame) -> DataFrame:
        """Parse messages into valid records of a type listed in :data:`RECORD_TOPICS`."""
        birthday_format = self.inputs.birthdays
        parsers = {
            "users": lambda: users.user_records(messages, birthday_format),
            "user_changes": lambda: users.user_changes(messages, birthday_format),
            "supplements": lambda: users.supplement_records(messages),
            "orders": lambda: orders.order_records(messages),
            "details": lambda: orders.detail_records(messages),
            "sends": lambda: filter_valid_records(page_log.parse_events(messages)),
        }
        return parsers[record_type]()

    def _records(self, record_type: str, lookback: Lookback | None = None) -> DataFrame:
        topic = RECORD_TOPICS[record_type]
        if self.inputs.records is None:
            return self.parsed(
                record_type, self.feed if topic == "cdc_feed" else self.log
            )
        template_df = self.parsed(record_type, create_inline_messages(self.spark, []))
        return read_records(self.inputs, topic, record_type, template_df, lookback)

    @cached_property
    def categories(self) -> DataFrame:
        """The flattened category hierarchy."""
        levels = (self.table(f"base_category{level}") for level in (1, 2, 3))
        return dimensions.flatten_categories(*levels)

    @cached_property
    def skus(self) -> DataFrame:
        """The denormalized SKU dimension."""
        return dimensions.flatten_skus(
            *map(self.table, ("sku_info", "spu_info", "base_trademark"))
        )

    @cached_property
    def intents(self) -> DataFrame:
        """The search intent of each searchable category name."""
        return dimensions.build_search_intents(
            self.categories, self.table("category_compare_dic")
        )

    @cached_property
    def user_records(self) -> DataFrame:
        """Valid user inserts and updates."""
        return self._records("users")

    @cached_property
    def supplement_records(self) -> DataFrame:
        """Valid supplementary records."""
        return self._records("supplements")

    @cached_property
    def user_changes(self) -> DataFrame:
        """User inserts, updates and deletes."""
        return self._records("user_changes")

    @cached_property
    def current_users(self) -> DataFrame:
        """Users that exist after applying the full feed, with age groups as of the run year."""
        return users.current_users(self.user_changes, self.run_date.year)

    @cached_property
    def tag_records(self) -> list[DataFrame]:
        """User and supplementary records, materialized so that plans do not parse them repeatedly."""
        return materialize_all(self.user_records, self.supplement_records)

    @cached_property
    def user_tags(self) -> DataFrame:
        """All demographic tag rows."""
        return user_tags.user_tags(*self.tag_records, self.run_date.year)

    @cached_property
    def order_records(self) -> DataFrame:
        """Valid order inserts and updates."""
        return self._records("orders")

    @cached_property
    def detail_records(self) -> DataFrame:
        """Valid order detail inserts and updates."""
        return self._records("details")

    def order_lines(self, *columns: str) -> DataFrame:
        """Return all order lines with at least the given columns (all columns by default)."""
        records = (self.order_records, self.detail_records)
        if columns:
            records = (orders.prune_line_inputs(df, columns) for df in records)
        return orders.order_lines(*materialize_all(*records))

    def recent_lines(self, *columns: str) -> DataFrame:
        """Return the order lines created by known users in the lookback window."""
        return age.filter_known_users(
            self.order_lines("uid", *columns), "create_time", self.lookback
        )

    def with_product(self, lines: DataFrame) -> DataFrame:
        """Enrich order lines with their brand and level-3 category."""
        return dimensions.with_product(lines, as_lookup(self.skus))

    def with_product_and_category(self, lines: DataFrame) -> DataFrame:
        """Enrich order lines with their brand and category hierarchy."""
        categories = as_lookup(self.categories)
        return dimensions.with_category(self.with_product(lines), categories)

    @cached_property
    def identities(self) -> DataFrame:
        """The device id, user id and timestamp of every valid log message."""
        return filter_valid_records(page_log.parse_identities(self.log))

    @cached_property
    def sends(self) -> DataFrame:
        """Valid page log events, including resent duplicates."""
        return self._records("sends")

    def recent_sends(self, only_searches: bool = False) -> DataFrame:
        """Return ``sends`` in the lookback window, scanning only those days if pre-parsed."""
        if only_searches and self.inputs.records is None:
            return self.search_sends.filter(self.lookback.holds("ts"))
        recent = self._records("sends", self.lookback).filter(self.lookback.holds("ts"))
        return recent.filter("search_item IS NOT NULL") if only_searches else recent

    @cached_property
    def events(self) -> DataFrame:
        """Deduplicated device and search events."""
        return page_log.dedupe_events(self.sends)

    @cached_property
    def search_sends(self) -> DataFrame:
        """Valid search events, including resent duplicates."""
        if self.inputs.records is None:
            return page_log.search_sends(self.log)
        return self.sends.filter("search_item IS NOT NULL")

    @cached_property
    def searches(self) -> DataFrame:
        """Deduplicated search events."""
        return page_log.dedupe_events(self.search_sends)

    def clean_actions(self, lookback: Lookback) -> DataFrame:
        """Return cleaned user actions for the whole days in ``lookback``, reading only those days."""
        recent = self.table("user_actions").filter(lookback.holds_timestamp("ts"))
        return actions.clean_actions(recent)

    @cached_property
    def recent_actions(self) -> DataFrame:
        """Cleaned user actions in the lookback window."""
        return self.clean_actions(self.lookback)

    def with_gender_scores(self, cleaned_actions: DataFrame) -> DataFrame:
        """Add each cleaned action's contribution to the gender scores."""
        affinities = dimensions.build_category_affinities(self.table("base_category1"))
        return gender.score_actions(cleaned_actions, as_lookup(affinities))

    @cached_property
    def gender_tags(self) -> DataFrame:
        """The gender scores and tag of every recently active user."""
        return gender.gender_tags(
            self.with_gender_scores(self.recent_actions), self.lookback
        )

    @cached_property
    def age_coefficients(self) -> DataFrame:
        """Every recently active user's coefficients for the six dimensions of the age model."""
        log_coefficients, order_coefficients = run_concurrently(
            self.spark, self._log_coefficients, self._order_coefficients
        )
        return log_coefficients.join(order_coefficients, "uid", "full")

    def _log_coefficients(self) -> DataFrame:
        recent = age.filter_known_users(self.recent_sends(), "ts", self.lookback)
        return materialize(
            age.compute_log_coefficients(recent, as_lookup(self.intents))
        )

    def _order_coefficients(self) -> DataFrame:
        lines = self.recent_lines("pay_time_slot", "total_amount", "sku_id")
        return age.compute_order_coefficients(self.with_product_and_category(lines))

    def inferred_bands(self, weights: Weights = PRODUCTION_WEIGHTS) -> DataFrame:
        """Infer each user's age band from behaviour, including social actions only if weighted."""
        coefficients = self.age_coefficients
        if weights.get(SOCIAL.name):
            social_coefficients = age.compute_social_coefficients(self.recent_actions)
            coefficients = coefficients.join(social_coefficients, "uid", "full")
        return age.inferred_bands(coefficients, weights)

    def profiles(self, weights: Weights = PRODUCTION_WEIGHTS) -> DataFrame:
        """Build a profile with all five tags for every current user."""
        tagged_users, age_bands = run_concurrently(
            self.spark,
            self._users_with_simple_tags,
            lambda: self.inferred_bands(weights),
        )
        return profiles.build_user_profiles(tagged_users, age_bands)

    def _users_with_simple_tags(self) -> DataFrame:
        body_measurements = self.table("body_measurements")
        weight_candidates = measurements.build_weight_candidates(
            body_measurements, self.run_date
        )
        tagged_users = profiles.with_non_age_tags(
            self.current_users,
            self.gender_tags,
            get_latest_per_key(weight_candidates, ["uid"], measurements.RECORD_ORDER),
            heights.height_tags(body_measurements, self.run_date),
        )
        return materialize(tagged_users)
