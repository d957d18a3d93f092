"""Data quality, drift and reconciliation checks for tags and their source data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    inline,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    unix_millis,
    when,
)

from tagloom.functions.columns import typed_literal, create_literal_df
from tagloom.functions.demographics import ADULT_AGE, HOUSEHOLD, ZODIAC_SIGNS, UNKNOWN
from tagloom.functions.times import local_date
from tagloom.functions.units import HEIGHT_RANGE_CM, WEIGHT_RANGE_KG
from tagloom.plans.gender import DECLARED_GENDERS
from tagloom.session import materialize

BASELINE_DAYS = 7
MAX_DEVIATIONS = 3.0
MAX_DISTANCE = 0.2
MAX_SHIFT = 0.1
MAX_REJECTED_RISE = 0.3
MIN_SHIFT_RECORDS = 30
DRIFTING_TAGS = ("age_group", "gender", "constellation")

# A metric must exceed its threshold by more than floating-point error to raise an alert.
_FLOAT_TOLERANCE = 1e-9


def _tag_validation_rules() -> dict[str, Column]:
    return {
        "age": col("age") >= ADULT_AGE,
        "gender": col("gender").isin(*DECLARED_GENDERS, HOUSEHOLD),
        "height_cm": col("height_cm").between(*HEIGHT_RANGE_CM),
        "weight_kg": col("weight_kg").between(*WEIGHT_RANGE_KG),
        "constellation": col("constellation").isin(*ZODIAC_SIGNS),
    }


def tag_quality(tags: DataFrame) -> DataFrame:
    """Count missing, invalid and duplicate values and conflicting users per demographic tag."""
    rules = _tag_validation_rules()
    tag_structs = (
        struct(
            expr(f"'{tag}' AS tag"),
            expr(f"string({tag}) AS value"),
            is_valid.alias("valid"),
        )
        for tag, is_valid in rules.items()
    )
    per_user = (
        tags.select("user_id", "ts", inline(array(*tag_structs)))
        .groupBy("tag", "user_id", "ts", "value", "valid")
        .count()
        .groupBy("tag", "user_id")
        .agg(
            expr("sum(count) AS total"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS missing"),
            expr("sum(count) FILTER (WHERE NOT valid) AS invalid"),
            expr("sum(count - 1) FILTER (WHERE value IS NOT NULL) AS duplicates"),
            expr("int(min(value) < max(value)) AS conflicting_users"),
        )
        .drop("user_id")
    )
    tag_names = typed_literal(
        [{"tag": tag} for tag in rules], "array<struct<tag: string>>"
    )
    all_tags = create_literal_df(tags.sparkSession, tag_names)
    agg_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in per_user.columns[1:]
    ]
    return (
        per_user.unionByName(all_tags, allowMissingColumns=True)
        .groupBy("tag")
        .agg(*agg_exprs)
    )


def tag_drift(tags: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Compare each tag's daily distribution with the prior week's by total variation distance."""
    daily_counts = (
        tags.withColumn("seen_on", local_date("ts"))
        .unpivot("seen_on", list(DRIFTING_TAGS), "tag", "value")
        .groupBy("tag", "value", "seen_on")
        .count()
    )
    distributions = materialize(
        daily_counts.selectExpr(
            "*", f"explode(sequence(0, {BASELINE_DAYS})) AS days_later"
        )
        .groupBy("tag", "value", date_add("seen_on", "days_later").alias("day"))
        .agg(
            expr("sum(IF(days_later = 0, count, 0)) AS today"),
            expr("sum(IF(days_later > 0, count, 0)) AS before"),
        )
    )
    totals = distributions.groupBy("tag", "day").agg(
        expr("sum(today) AS tag_rows"), expr("sum(before) AS baseline_rows")
    )
    distance_sql = (
        "sum(abs(try_divide(today, tag_rows) - try_divide(before, baseline_rows))) / 2"
    )
    return (
        distributions.join(totals.filter("tag_rows > 0"), ["tag", "day"])
        .groupBy("tag", "day", "tag_rows", "baseline_rows")
        .agg(expr(f"IF(baseline_rows > 0, least({distance_sql}, 1), NULL) AS distance"))
        .withColumn(
            "alert",
            expr(f"coalesce(distance > {max_distance} + {_FLOAT_TOLERANCE}, false)"),
        )
    )


def action_drift(
    actions: DataFrame, max_deviations: float = MAX_DEVIATIONS
) -> DataFrame:
    """Compare each action's daily count with the prior seven days' mean and standard deviation."""
    daily_counts = materialize(
        actions.filter("action IS NOT NULL AND ts IS NOT NULL")
        .groupBy("action", local_date(unix_millis("ts")).alias("day"))
        .agg(count_distinct("action_id").alias("actions"))
    )
    first_day, last_day = daily_counts.selectExpr(
        "unix_date(min(day))", "unix_date(max(day))"
    ).first()
    date_spine = (
        daily_counts.select("action")
        .distinct()
        .selectExpr(
            "action", f"explode(sequence({first_day or 0}, {last_day or 0})) AS number"
        )
        .selectExpr("action", "date_from_unix_date(number) AS day")
    )
    # Each action has one row per day, so the date range bounds the window partition size.
    baseline_window = (
        Window.partitionBy("action").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    has_baseline = count("*").over(baseline_window) == BASELINE_DAYS
    is_outlier = (
        f"abs(actions - baseline) > {max_deviations} * spread + {_FLOAT_TOLERANCE}"
    )
    return (
        date_spine.join(daily_counts, ["action", "day"], "left")
        .fillna(0, ["actions"])
        .withColumns(
            {
                "baseline": when(has_baseline, avg("actions").over(baseline_window)),
                "spread": when(
                    has_baseline, stddev_pop("actions").over(baseline_window)
                ),
            }
        )
        .selectExpr(
            "*",
            "try_divide(actions - baseline, spread) AS z",
            f"coalesce({is_outlier}, false) AS alert",
        )
    )


def measurement_drift(
    validated_measurements: DataFrame,
    max_shift: float = MAX_SHIFT,
    min_records: int = MIN_SHIFT_RECORDS,
    max_rejected_rise: float = MAX_REJECTED_RISE,
) -> DataFrame:
    """Compare daily measurements with the prior week's, per kind and source.

    ``shift`` is the relative change in the mean of valid measurements. Most unit changes invalidate
    every record, so ``rejected_rise`` reports the change in the rejection rate. Neither metric
    raises an alert when based on fewer than ``min_records`` records for the day.
    """
    daily_stats = (
        validated_measurements.filter("ts_ms IS NOT NULL")
        .fillna(UNKNOWN, ["source"])
        .groupBy("kind", "source", local_date("ts_ms").alias("day"))
        .agg(
            expr("count_if(status = 'ok') AS records"),
            expr("count_if(status != 'ok') AS rejected"),
            expr("sum(amount) FILTER (WHERE status = 'ok') AS total"),
        )
    )
    day_window = Window.partitionBy("kind", "source").orderBy(unix_date("day"))
    baseline_total, baseline_records, baseline_rejected = (
        F.sum(name).over(day_window.rangeBetween(-BASELINE_DAYS, -1))
        for name in ("total", "records", "rejected")
    )
    metrics = {
        "mean_amount": try_divide("total", "records"),
        "baseline": try_divide(baseline_total, baseline_records),
        "usual": try_divide(baseline_rejected, baseline_records + baseline_rejected),
    }
    has_mean_shift = (
        f"records >= {min_records} AND abs(shift) > {max_shift} + {_FLOAT_TOLERANCE}"
    )
    has_rejection_spike = f"records + rejected >= {min_records} AND rejected_rise > {max_rejected_rise} + {_FLOAT_TOLERANCE}"
    return (
        daily_stats.withColumns(metrics)
        .selectExpr(
            "* EXCEPT (total, usual)",
            "mean_amount / baseline - 1 AS shift",
            "rejected / (records + rejected) - usual AS rejected_rise",
        )
        .selectExpr(
            "*",
            f"coalesce(({has_mean_shift}) OR ({has_rejection_spike}), false) AS alert",
        )
    )


def reconcile_by_day(row_counts: DataFrame) -> DataFrame:
    """Reconcile the ``direct_rows`` and ``layered_rows`` tag row counts per day."""
    return row_counts.groupBy(local_date("ts").alias("day")).agg(
        expr("sum(direct_rows) AS direct_rows"),
        expr("sum(layered_rows) AS layered_rows"),
        expr("sum(greatest(direct_rows - layered_rows, 0)) AS only_direct"),
        expr("sum(greatest(layered_rows - direct_rows, 0)) AS only_layered"),
        expr("count(DISTINCT IF(layered_rows > 0, user_id, NULL)) AS layered_users"),
    )


def find_unmatched_rows(row_counts: DataFrame) -> DataFrame:
    """Return tag rows whose counts differ between builds; ``side`` names the build with more."""
    side = expr("IF(direct_rows > layered_rows, 'direct', 'layered')")
    return row_counts.filter("direct_rows != layered_rows").withColumn("side", side)
