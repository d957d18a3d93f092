"""Build cumulative visitor profiles from device events, with device and search age scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, count, expr, lit, size

from tagloom.functions.devices import to_sorted_csv, primary_os
from tagloom.functions.times import window_end
from tagloom.operators.timeline import (
    RunningDistinct,
    RunningConcat,
    Timeline,
    RunningSum,
)
from tagloom.periods import MINUTE_MS
from tagloom.plans.age_model import (
    DEVICE,
    PRODUCTION_WEIGHTS,
    SEARCH,
    Weights,
    expand_bands_sql,
)
from tagloom.plans.dimensions import with_intent
from tagloom.plans.page_log import DEVICE_ATTRIBUTES
from tagloom.session import materialize

SNAPSHOT_INTERVAL_MS = 2 * MINUTE_MS
PROFILE_SET_COLUMNS = (*DEVICE_ATTRIBUTES, "search_item")
ATTRIBUTE_COUNT_KEYS = ("uid", "attribute", "seen")


def build_running_profiles(events: DataFrame) -> DataFrame:
    """Return the visitor's page views, devices and distinct search term count as of each event."""
    events = materialize(events.drop("ts"))
    first_searches = (
        events.filter("search_item IS NOT NULL")
        .groupBy("uid", "search_item")
        .agg(F.min("seq").alias("seq"))
    )
    # A marker row just before each term's first search turns the distinct count into a running sum.
    events_with_markers = events.selectExpr(
        "* EXCEPT (search_item)", "1 AS is_event"
    ).unionByName(
        first_searches.selectExpr("uid", "seq", "0 AS is_event"),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(events_with_markers, ["uid"], ["seq", "is_event"]).running(
        pv=RunningSum("is_event"),
        search_terms=RunningSum(expr("1 - is_event")),
        **{name: RunningDistinct(name) for name in DEVICE_ATTRIBUTES},
    )
    return timeline.rows.filter("is_event = 1").select(
        "seq",
        "uid",
        "pv",
        *(to_sorted_csv(name).alias(name) for name in DEVICE_ATTRIBUTES),
        "search_terms",
    )


def build_profile_history(
    events: DataFrame, intents: DataFrame, window_ms: int = SNAPSHOT_INTERVAL_MS
) -> DataFrame:
    """Snapshot each visitor's cumulative profile at the end of every window they were active in.

    Events are pre-aggregated to a count per window and the first window in which each value occurs.
    The running aggregation then processes each value once, however often a visitor repeats it.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in PROFILE_SET_COLUMNS)
    first_seen = (
        events.withColumn("window_end", window_end("ts", window_ms))
        .selectExpr(
            "uid",
            "window_end",
            f"stack({len(PROFILE_SET_COLUMNS) + 1}, 'window', string(window_end), {stack_args})"
            " AS (attribute, seen)",
        )
        .filter("seen IS NOT NULL OR attribute = 'window'")
        .groupBy("uid", "attribute", "seen")
        .agg(expr("min(window_end) AS window_end"), expr("count(*) AS events"))
        .withColumn("search_item", expr("IF(attribute = 'search_item', seen, NULL)"))
    )
    by_window = with_intent(first_seen, intents).groupBy("uid", "window_end")
    window_deltas = by_window.agg(*_profile_aggregates(counted="window"))
    concat_aggs = {
        name: RunningConcat(name) for name in (*PROFILE_SET_COLUMNS, "found")
    }
    # Weight by page views: a very active visitor has relatively few rows, but large arrays in each.
    timeline = Timeline.of(window_deltas, ["uid"], ["window_end"], weight="pv")
    return timeline.running(pv=RunningSum("pv"), **concat_aggs).rows


def count_attribute_values(events: DataFrame) -> DataFrame:
    """Count each visitor's ``events``, in total and per attribute value (``seen``).

    Events are aggregated per device before unpivoting, since a visitor has few devices.
    A value can still have several rows, which :func:`merge_attribute_counts` sums.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in DEVICE_ATTRIBUTES)
    unpivot_sql = f"stack({len(DEVICE_ATTRIBUTES) + 1}, 'pv', '', {stack_args}) AS (attribute, seen)"
    device_counts = events.groupBy("uid", *DEVICE_ATTRIBUTES).agg(
        count("*").alias("events")
    )
    searches = events.selectExpr(
        "uid", "'search_item' AS attribute", "search_item AS seen", "1L AS events"
    )
    combined = device_counts.selectExpr("uid", unpivot_sql, "events").unionByName(
        searches
    )
    return combined.filter("seen IS NOT NULL")


def merge_attribute_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum stored and incoming counts. ``changed`` flags rows to write: page views and new values."""
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    return combined.groupBy(*ATTRIBUTE_COUNT_KEYS).agg(
        expr("sum(events) AS events"),
        expr("attribute = 'pv' OR bool_and(is_new) AS changed"),
    )


def assemble_profiles(attribute_counts: DataFrame, intents: DataFrame) -> DataFrame:
    """Aggregate attribute counts into one profile per visitor."""
    with_terms = attribute_counts.withColumn(
        "search_item", expr("IF(attribute = 'search_item', seen, NULL)")
    )
    return (
        with_intent(with_terms, intents)
        .groupBy("uid")
        .agg(*_profile_aggregates(counted="pv"))
    )


def _profile_aggregates(counted: str) -> list[Column]:
    set_exprs = (
        f"collect_list(seen) FILTER (WHERE attribute = '{x}') AS {x}"
        for x in PROFILE_SET_COLUMNS
    )
    page_views_sql = f"sum(events) FILTER (WHERE attribute = '{counted}') AS pv"
    return [
        expr(sql)
        for sql in (page_views_sql, "collect_list(found) AS found", *set_exprs)
    ]


def with_search_scores(rows: DataFrame, weight: float = 1.0) -> DataFrame:
    """Add ``search``, the mean scores of the ``found`` terms. Unknown intents score zero."""
    scores_by_intent = SEARCH.weighted_table(weight)
    intents = col("found.search_category")
    term_count = size(intents)
    intent_counts = array(
        *(
            term_count - size(array_remove(intents, intent))
            for intent in scores_by_intent
        )
    )
    total_exprs = (
        " + ".join(f"_terms[{i}] * {score}D" for i, score in enumerate(band_scores))
        for band_scores in zip(*scores_by_intent.values(), strict=True)
    )
    means_sql = ", ".join(
        f"({total}) / greatest(size(found), 1)" for total in total_exprs
    )
    return rows.withColumn("_terms", intent_counts).selectExpr(
        "* EXCEPT (_terms)", f"array({means_sql}) AS {SEARCH.name}"
    )


def score_profiles(
    profiles: DataFrame, weights: Weights = PRODUCTION_WEIGHTS
) -> DataFrame:
    """Add the primary OS and twelve age scores to profiles, and format their sets as CSV strings."""
    # The lambda also disables whole-stage codegen, so Spark compiles these columns separately.
    # Compiled together, they are too large for the JIT.
    category_cols = {
        name: expr(
            f"IF(exists(found.{name}, each -> each IS NOT NULL),"
            f" concat_ws(',', sort_array(array_distinct(found.{name}))), NULL)"
        )
        for name in ("b1_category", "search_category")
    }
    search_scored = with_search_scores(profiles, weights[SEARCH.name])
    scored = search_scored.withColumn("judge_os", primary_os("os")).withColumns(
        {
            DEVICE.name: DEVICE.scores("judge_os", weights[DEVICE.name]),
            **category_cols,
            **{name: to_sorted_csv(name) for name in PROFILE_SET_COLUMNS},
        }
    )
    return scored.selectExpr(
        "uid",
        "window_end",
        "pv",
        *PROFILE_SET_COLUMNS,
        "judge_os",
        *category_cols,
        *expand_bands_sql(DEVICE.name, DEVICE.prefix),
        *expand_bands_sql(SEARCH.name, SEARCH.prefix),
    )
