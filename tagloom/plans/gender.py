"""Gender tags inferred from the categories of a user's purchases, cart adds, favorites and views."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, when

from tagloom.functions.columns import first_matching_label, map_lookup
from tagloom.functions.demographics import HOUSEHOLD, UNKNOWN
from tagloom.functions.times import period_index
from tagloom.operators.statistics import build_crosstab
from tagloom.periods import DAY_MS, LOOKBACK_DAYS, Lookback, epoch_day

GENDERS = ("female", "male", HOUSEHOLD)
AFFINITIES = ("female", "male", "family")
DECLARED_GENDERS = {"F": "female", "M": "male"}

# Weights are decimal strings so that score comparisons are exact.
ACTION_WEIGHTS = {"purchase": "0.5", "cart": "0.3", "favorite": "0.3", "view": "0.2"}

# One gender's score must exceed the other's by more than this fraction of the user's total score.
SCORE_MARGIN = "0.1"

_SCORE_COLUMNS = tuple(f"{affinity}_score" for affinity in AFFINITIES)
_TOTAL_SCORE_SQL = f"({' + '.join(_SCORE_COLUMNS)})"


def score_actions(actions: DataFrame, affinities: DataFrame) -> DataFrame:
    """Compute the three affinity scores per weighted action, with a purchase's category as ``bought``."""
    weighted_actions = actions.withColumn(
        "points", map_lookup("action", ACTION_WEIGHTS, "decimal(2, 1)")
    )
    return (
        weighted_actions.filter("points IS NOT NULL")
        .join(affinities, "category", "left")
        .selectExpr(
            "uid",
            "ts_ms",
            "IF(action = 'purchase', category, NULL) AS bought",
            *(
                f"CAST(IF(affinity = '{affinity}', coalesce(points * weight, 0), 0)"
                f" AS DECIMAL(8, 4)) AS {affinity}_score"
                for affinity in AFFINITIES
            ),
        )
    )


def _predict_gender(multi_category_sql: str) -> Column:
    margin_sql = f"{SCORE_MARGIN} * {_TOTAL_SCORE_SQL}"
    prediction = first_matching_label(
        {
            "male": f"male_score - female_score > {margin_sql}",
            "female": f"female_score - male_score > {margin_sql}",
            HOUSEHOLD: f"{multi_category_sql} AND female_score <= {margin_sql}",
        }
    )
    return when(expr(f"{_TOTAL_SCORE_SQL} > 0"), prediction)


def gender_tags(scored_actions: DataFrame, lookback: Lookback) -> DataFrame:
    """Sum each active user's scores over the lookback and predict a gender, null if inconclusive."""
    totals = (
        scored_actions.filter(lookback.holds("ts_ms"))
        .groupBy("uid")
        .agg(
            *(
                expr(f"CAST(sum({name}) AS DECIMAL(20, 4)) AS {name}")
                for name in _SCORE_COLUMNS
            ),
            expr("count(DISTINCT bought) AS categories_bought"),
        )
    )
    return totals.withColumn("gender", _predict_gender("categories_bought >= 2"))


def build_gender_periods(
    scored_actions: DataFrame, first_run_date: date, last_run_date: date
) -> DataFrame:
    """Return the ranges of consecutive run dates over which a user's gender tag is unchanged.

    A tag can change only when an active day enters or leaves the lookback window, so only those
    dates are evaluated. This yields at most two rows per user and day, regardless of event volume.
    """
    score_sums = [expr(f"sum({name}) AS {name}") for name in _SCORE_COLUMNS]
    daily_scores = scored_actions.groupBy(
        "uid", period_index("ts_ms", DAY_MS).alias("day")
    ).agg(
        *score_sums,
        expr("min(bought) AS least_bought"),
        expr("max(bought) AS greatest_bought"),
    )
    change_points = daily_scores.selectExpr(
        "uid",
        f"stack(2, day + 1, struct(* EXCEPT (uid, day)), day + 1 + {LOOKBACK_DAYS}, NULL)"
        " AS (run_day, entering)",
    )
    user_window = Window.partitionBy("uid").orderBy("run_day")
    lookback_window = user_window.rangeBetween(1 - LOOKBACK_DAYS, 0)
    tagged = change_points.withColumns(
        {
            **{
                name: F.sum(f"entering.{name}").over(lookback_window)
                for name in _SCORE_COLUMNS
            },
            "least_bought": F.min("entering.least_bought").over(lookback_window),
            "greatest_bought": F.max("entering.greatest_bought").over(lookback_window),
        }
    ).select(
        "uid",
        "run_day",
        _predict_gender("least_bought < greatest_bought").alias("gender"),
    )
    return (
        tagged.withColumn("previous", lag("gender").over(user_window))
        .filter("gender IS DISTINCT FROM previous")
        .withColumn("next_turn", lead("run_day").over(user_window))
        .selectExpr(
            "uid",
            "gender",
            f"int(greatest(run_day, {epoch_day(first_run_date)})) AS first_day",
            f"int(least(next_turn - 1, {epoch_day(last_run_date)})) AS last_day",
        )
        .filter("gender IS NOT NULL AND first_day <= last_day")
        .selectExpr(
            "uid",
            "date_from_unix_date(first_day) AS first_date",
            "date_from_unix_date(last_day) AS last_date",
            "gender",
            "last_day - first_day + 1 AS days",
        )
    )


def build_gender_confusion_matrix(users: DataFrame, tags: DataFrame) -> DataFrame:
    """Build a confusion matrix of declared versus inferred gender for all current users."""
    declared = users.select(
        "uid", map_lookup("gender", DECLARED_GENDERS, "string").alias("declared")
    )
    labels = declared.join(tags.selectExpr("uid", "gender AS inferred"), "uid", "left")
    return build_crosstab(labels.fillna(UNKNOWN), "declared", "inferred")
