"""Check that monitoring jobs detect injected faults, which clean data cannot exercise."""

from datetime import date, datetime

from tagloom.jobs.body import measurement_drift_alerts
from tagloom.jobs.user_tags import layered_direct_reconcile
from tagloom.plans import changes
from tests.support import (
    cdc_message,
    cdc_feed_rows,
    collect_sorted_tuples,
    write_tables,
)


def test_unit_change_from_kilograms_to_catties_triggers_drift_alert(spark, tmp_path):
    daily_samples = [(1, "60", 30), (2, "66", 30), (3, "126", 30), (4, "190", 29)]
    weights = [
        (day, value) for day, value, count in daily_samples for _ in range(count)
    ]
    rows = [
        (n, n, "weight", value, None, "device", datetime(2025, 5, day))
        for n, (day, value) in enumerate(weights)
    ]
    drift = measurement_drift_alerts(
        spark, write_tables(tmp_path, {"body_measurements": rows})
    )
    assert collect_sorted_tuples(drift.filter("alert").select("day", "shift")) == [
        (date(2025, 5, 3), 1.0)
    ]


def test_unit_changes_to_inches_metres_and_grams_trigger_drift_alerts(spark, tmp_path):
    unit_changes = [
        ("height", "170", "67"),
        ("height", "170", "1.7"),
        ("weight", "65", "65000"),
    ]
    records = [
        (kind, value, None, after, datetime(2025, 5, day))
        for kind, before, after in unit_changes
        for day, value in [(1, before), (2, before), (3, after)] * 50
    ]
    rows = [(n, n, *record) for n, record in enumerate(records)]
    drift = measurement_drift_alerts(
        spark, write_tables(tmp_path, {"body_measurements": rows})
    )
    alerts = collect_sorted_tuples(
        drift.filter("alert").select("source", "day", "rejected_rise")
    )
    assert alerts == [
        (source, date(2025, 5, 3), 1.0) for source in ("1.7", "65000", "67")
    ]


def test_reconciliation_detects_message_dropped_by_layer(spark, tmp_path, monkeypatch):
    feed = [
        cdc_message("user_info", {"id": 1}, 5),
        *[cdc_message("user_info_sup_msg", {"uid": 1}, 5)] * 2,
    ]
    source = write_tables(tmp_path / "source", {"cdc_feed": cdc_feed_rows(feed)})
    original_routed = changes.routed
    monkeypatch.setattr(
        changes, "routed", lambda messages: original_routed(messages).filter("seq != 3")
    )
    report = layered_direct_reconcile(spark, source, tmp_path)
    assert collect_sorted_tuples(report) == [(date(1970, 1, 1), 2, 1, 1, 0, 1)]
    differences = spark.read.parquet(str(tmp_path / "layers" / "differences"))
    assert collect_sorted_tuples(differences.select("sup_seq", "side")) == [
        (3, "direct")
    ]
