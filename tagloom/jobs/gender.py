"""Gender tag jobs: daily snapshot, history backfill, daily changes and evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.compare import diff_snapshots
from tagloom.periods import DEFAULT_RUN_DATE, Lookback
from tagloom.plans import gender
from tagloom.session import materialize
from tagloom.shop import Shop
from tagloom.sources.inputs import Source
from tagloom.sources.outputs import Outputs, Target

FIRST_HISTORY_DATE = date(2025, 4, 2)
LAST_HISTORY_DATE = date(2025, 5, 16)


def gender_tag_daily(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Tag users as female, male or household from 30 days of purchases, saves and views."""
    tags = Shop(spark, source, run_date).gender_tags
    return Outputs.of(spark, target).write_for_date("gender_tags", tags, run_date)


def gender_tag_history(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    first_run_date: date = FIRST_HISTORY_DATE,
    last_run_date: date = LAST_HISTORY_DATE,
) -> DataFrame:
    """Backfill the daily gender tag over a range of run dates, stored as validity periods."""
    shop = Shop(spark, source)
    actions = shop.clean_actions(Lookback.spanning(first_run_date, last_run_date))
    periods = gender.build_gender_periods(
        shop.with_gender_scores(actions), first_run_date, last_run_date
    )
    return Outputs.of(spark, target).write("gender_history", periods)


def gender_tag_changes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the users whose gender tag was added, removed or changed since the previous day."""
    shop = Shop(spark, source)
    previous_date = run_date - timedelta(days=1)
    actions = shop.clean_actions(Lookback.spanning(previous_date, run_date))
    scored = materialize(shop.with_gender_scores(actions))
    old_tags, new_tags = (
        gender.gender_tags(scored, Lookback(day)) for day in (previous_date, run_date)
    )
    changes = diff_snapshots(old_tags, new_tags, "uid", "gender")
    return Outputs.of(spark, target).write_for_date("gender_changes", changes, run_date)


def gender_model_confusion(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the confusion matrix of the behavioural gender tag against declared gender."""
    shop = Shop(spark, source, run_date)
    return gender.build_gender_confusion_matrix(shop.current_users, shop.gender_tags)
