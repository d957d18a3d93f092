"""Tests that streaming results are unaffected by batch boundaries, retries and restarts.

All messages, including the malformed ones, are synthetic.
"""

import json
from datetime import UTC, datetime
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tagloom import catalog
from tagloom.operators import broadcasts
from tagloom.periods import DAY_MS, HOUR_MS, MINUTE_MS
from tagloom.sources.database import Database
from tagloom.sources.inputs import Inputs
from tagloom.streaming import runner
from tagloom.streaming.actions import activity_burst_stream
from tagloom.streaming.application import run_tagging_application
from tagloom.streaming.body import height_tag_stream
from tagloom.streaming.changes import cdc_relay, cdc_router, cdc_table_mirror
from tagloom.streaming.orders import order_scores_stream
from tagloom.streaming.users import user_tags_stream
from tagloom.streaming.visitors import behavior_scores_stream, log_identity_stream
from tests.awkward import START_MS, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    cdc_message,
    check_jobs_concurrently,
    cdc_feed_rows,
    batch_job_params,
    collect_dicts,
    run_log,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

TABLES = make_edge_case_tables(seed=2)
USER_CDC_PAIR = [
    cdc_message("user_info", {"id": 1, "birthday": 1}, START_MS),
    cdc_message("user_info_sup_msg", {"uid": 1}, START_MS),
]
UNORDERED_TABLES = ("body_measurements", "user_actions")
STREAM_INPUTS = {
    "cdc_relay": "cdc_feed",
    "cdc_router": "cdc_feed",
    "zodiac_tag_stream": "cdc_feed",
    "log_identity_stream": "page_log",
    "cdc_table_mirror": "cdc_feed",
    "discount_stream": "price_feed",
    "height_tag_stream": "body_measurements",
    "activity_burst_stream": "user_actions",
}


def run_incrementally(spark, folder, job, table, batches):
    """Append one batch to a table at a time, restarting the job after each.

    The checkpoint commit is deleted after the second batch to simulate a crash between
    writing the output and committing, so that micro-batch is replayed.
    """
    source = write_tables(folder / "source", {**TABLES, table: []})
    for batch_index, batch in enumerate(batches):
        write_tables(source, {table: batch})
        result = job(spark, source, folder / "target")
        if batch_index == 1:
            delete_last_commit(folder / "target")
    return source, result


def delete_last_commit(target):
    for commits_dir in target.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def split_into_batches(rows, num_batches=3):
    bounds = [len(rows) * i // num_batches for i in range(num_batches + 1)]
    return [rows[start:end] for start, end in pairwise(bounds)]


def assert_resumes_to_the_stated_result(spark, folder, name):
    table = STREAM_INPUTS[name]
    rows = TABLES[table]
    input_rows = (
        Random(0).sample(rows, len(rows)) if table in UNORDERED_TABLES else sorted(rows)
    )
    job = catalog.jobs()[name]
    source, result = run_incrementally(
        spark, folder / name, job, table, split_into_batches(input_rows)
    )
    json_column = "image" if "image" in result.columns else None
    assert_same_rows(
        collect_dicts(result), run_reference_sql(source, name), json_column
    )


@pytest.mark.parametrize("names", batch_job_params(list(STREAM_INPUTS)))
def test_streams_resume_without_data_loss_or_duplicates(spark, tmp_path, names):
    check_jobs_concurrently(spark, assert_resumes_to_the_stated_result, tmp_path, names)


def test_latest_behavior_snapshots_include_all_events(spark, tmp_path):
    started_at_ms = datetime.now().timestamp() * 1000
    batches = split_into_batches(sorted(TABLES["page_log"]))
    source, result = run_incrementally(
        spark, tmp_path, behavior_scores_stream, "page_log", batches
    )
    expected = run_reference_sql(source, "last_behavior_snapshots")
    assert_same_rows(collect_dicts(result.drop("window_end")), expected)
    for (window_end,) in collect_sorted_tuples(result.select("window_end")):
        assert window_end > started_at_ms and window_end % (2 * MINUTE_MS) == 0


def out_of_order_feed(seed, max_delay_ms, make_message):
    """Build a feed whose event times lag a randomly advancing clock by less than `max_delay_ms`."""
    random = Random(seed)
    clock_ms = START_MS
    messages = []
    for _ in range(600):
        clock_ms += random.choice(
            [0, 0, 0, 0, 1, 1000, 1000, 20_000, MINUTE_MS, 15 * MINUTE_MS]
        )
        messages.append(
            make_message(random, clock_ms - random.choice([0, max_delay_ms - 1]))
        )
    return cdc_feed_rows(messages)


def user_or_supplement(random, ts_ms):
    if random.random() < 0.5:
        return cdc_message(
            "user_info", {"id": random.randrange(9), "birthday": 645926400000}, ts_ms
        )
    fields = {"uid": random.randrange(9), "height": "1.755", "unit_height": "m"}
    return cdc_message("user_info_sup_msg", fields, ts_ms)


def order_or_detail(random, ts_ms):
    order_id = random.randrange(3)
    if random.random() < 0.5:
        return cdc_message(
            "order_info", {"id": order_id, "create_time": random.randrange(3)}, ts_ms
        )
    fields = {
        "id": random.randrange(6),
        "order_id": order_id,
        "sku_id": random.randrange(30),
    }
    return cdc_message("order_detail", fields, ts_ms)


def test_user_tags_match_backfill_within_allowed_lateness(spark, tmp_path):
    batches = split_into_batches(out_of_order_feed(1, 20_000, user_or_supplement), 4)
    source, result = run_incrementally(
        spark, tmp_path, user_tags_stream, "cdc_feed", batches
    )
    assert_same_rows(
        collect_dicts(result), run_reference_sql(source, "user_tags_backfill")
    )
    assert run_log(tmp_path / "target")[-1]["state_rows"] < 300


def test_order_scores_match_backfill_within_allowed_lateness(spark, tmp_path):
    rows = out_of_order_feed(2, 3000, order_or_detail)
    batches = [
        rows[start:end]
        for start, end in pairwise([0, 200, 203, 215, 240, 241, 450, 600])
    ]
    source, result = run_incrementally(
        spark, tmp_path, order_scores_stream, "cdc_feed", batches
    )
    expected = run_reference_sql(source, "order_scores_backfill")
    assert_same_rows(collect_dicts(result), expected)
    stored_df = spark.read.parquet(
        str(tmp_path / "target" / "live_order_scores" / "lines")
    )
    assert_same_rows(collect_dicts(stored_df.drop("batch")), expected)


def test_order_scores_match_backfill_when_catalog_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    order_lines = collect_dicts(order_scores_stream(spark, awkward_dir))
    assert_same_rows(
        order_lines, run_reference_sql(awkward_dir, "order_scores_backfill")
    )


def test_idle_join_input_does_not_block_state_eviction_after_restart_on_rocksdb(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "runs_locally", lambda _: False)
    for day in range(3):
        feed = [
            cdc_message("user_info", {"id": n}, START_MS + day * DAY_MS)
            for n in range(20)
        ]
        feed += [cdc_message("user_info_sup_msg", {"uid": 1}, START_MS)] * (day == 0)
        source = write_tables(
            tmp_path / "source", {"cdc_feed": cdc_feed_rows(feed, 100 * day)}
        )
        tags_df = user_tags_stream(spark, source, tmp_path / "target", fan_out=1)
    assert collect_sorted_tuples(tags_df.select("user_seq", "sup_seq")) == [(1, 20)]
    assert run_log(tmp_path / "target")[-1]["state_rows"] == 20
    assert any((tmp_path / "target" / "progress").rglob("*.changelog"))


def test_skewed_join_key_is_spread_across_tasks(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", {"cdc_feed": cdc_feed_rows(USER_CDC_PAIR * 60)}
    )
    tags_df = user_tags_stream(spark, source, tmp_path, fan_out=4)
    assert tags_df.count() == tags_df.distinct().count() == 3600
    rows_per_task = [
        path.read_text().count("\n") for path in tmp_path.glob("topics/*/batch=0/*.txt")
    ]
    assert max(rows_per_task) < 0.6 * 3600


@pytest.fixture
def until_idle(monkeypatch):
    """Make streams in follow mode stop after processing all available input."""
    original_init = runner.StreamingQueryGroup.__init__
    monkeypatch.setattr(
        runner.StreamingQueryGroup,
        "__init__",
        lambda self, outputs, _: original_init(self, outputs),
    )


@pytest.mark.usefixtures("until_idle")
def test_follow_mode_uses_wall_clock_time_and_can_upsert_to_database(spark, tmp_path):
    now = datetime.now(UTC).replace(tzinfo=None)
    source = write_tables(
        tmp_path / "source", {"cdc_feed": cdc_feed_rows(USER_CDC_PAIR)}
    )
    assert (
        user_tags_stream(spark, source, year=2000, follow=True).first().age
        == now.year - 1970
    )

    inputs = Inputs(str(source), Database.embedded(spark, str(tmp_path / "database")))
    for seq, height in enumerate((170, 171)):
        record = (seq, 1, "height", str(height), "cm", "device", now)
        write_tables(source, {"body_measurements": [record]})
        height_tag_stream(
            spark, inputs, tmp_path, database_table="heights", follow=True
        )
        stored_df = inputs.database.query(spark, "SELECT * FROM heights")
        assert collect_sorted_tuples(stored_df.select("uid", "height_cm")) == [
            (1, height)
        ]


def test_relay_can_start_from_latest_message_and_echo_rows(spark, tmp_path, capsys):
    for first_seq in (1, 4):
        rows = cdc_feed_rows([cdc_message("user_info", {}, 1)] * 3, first_seq)
        source = write_tables(tmp_path / "source", {"cdc_feed": rows})
        relayed_df = cdc_relay(spark, source, tmp_path, from_latest=True, echo=2)
    assert collect_sorted_tuples(relayed_df.select("seq")) == [(4,), (5,), (6,)]
    *rows, summary_line = capsys.readouterr().out.splitlines()
    assert len(rows) == 2 and summary_line == "cdc_relay> ... and 1 more"


def test_tables_with_similar_names_are_mirrored_to_separate_partitions(spark, tmp_path):
    names = ["a_b", "a/b", "A_b", "x" * 101, "x" * 102]
    feed = cdc_feed_rows(cdc_message(name, {"id": 1}, 1) for name in names)
    cdc_table_mirror(
        spark, write_tables(tmp_path / "source", {"cdc_feed": feed}), tmp_path
    )
    assert len(list(tmp_path.glob("mirror/batch=0/copy_of=*"))) == len(names)


def test_provisional_order_line_is_replaced_by_earlier_match(spark, tmp_path):
    rows = cdc_feed_rows(
        [
            cdc_message("order_detail", {"id": 9, "order_id": 1}, START_MS),
            cdc_message("order_info", {"id": 1}, START_MS + 1000),
            cdc_message("order_info", {"id": 1}, START_MS),
        ]
    )
    for batch, expected in [(rows[:2], [(2, 1)]), (rows[2:], [(3, 1)])]:
        source = write_tables(tmp_path / "source", {"cdc_feed": batch})
        order_lines_df = order_scores_stream(spark, source, tmp_path / "target")
        assert (
            collect_sorted_tuples(order_lines_df.select("order_seq", "detail_seq"))
            == expected
        )


def test_tags_are_published_as_json_strings_and_skipped_messages_are_logged(
    spark, tmp_path
):
    initial_messages = [
        cdc_message(
            "user_info", {"id": 1, "name": "A", "birthday": 645926400000}, START_MS
        ),
        cdc_message(
            "user_info_sup_msg", {"uid": 1, "height": 70, "unit_height": "in"}, START_MS
        ),
        cdc_message("user_info", {"id": None}, START_MS),
        "{",
    ]
    late_messages = [cdc_message("user_info", {"id": 1}, START_MS - MINUTE_MS)]
    for messages, seq in [(initial_messages, 1), (late_messages, 10)]:
        source = write_tables(
            tmp_path / "source", {"cdc_feed": cdc_feed_rows(messages, seq)}
        )
        user_tags_stream(spark, source, tmp_path / "target", fan_out=1)
    topic_files = (tmp_path / "target" / "topics" / "user_tags").glob("*/*.txt")
    assert json.loads("".join(path.read_text() for path in topic_files)) == {
        **{"user_seq": "1", "sup_seq": "2", "user_id": "1", "ts": str(START_MS)},
        **{"login_name": "", "name": "A", "phone": "", "email": "", "gender": "home"},
        **{
            "age": "35",
            "age_group": "35-39",
            "constellation": "双子座",
            "height_cm": "177.8",
        },
    }
    first_batch, late_batch = (
        entry for entry in run_log(tmp_path / "target") if entry["rows"]
    )
    assert first_batch["skipped"]["users"] == {"unreadable": 1, "invalid": 1}
    assert late_batch["late"] == 1


def test_late_action_retracts_alert(spark, tmp_path):
    burst_rows = [
        (n, 1, "view", 1, "x", datetime(2025, 5, 1, 12, 2)) for n in range(20)
    ]
    late_rows = [
        (n, 1, "view", 1, "x", datetime(2025, 5, 1, 12, 1)) for n in range(20, 24)
    ]
    for batch, expected in [(burst_rows + late_rows[:3], [(20, 3)]), (late_rows, [])]:
        source = write_tables(tmp_path / "source", {"user_actions": batch})
        alerts_df = activity_burst_stream(spark, source, tmp_path / "target")
        assert (
            collect_sorted_tuples(alerts_df.select("actions", "previous_actions"))
            == expected
        )


def test_max_lateness_evicts_alert_state(spark, awkward_dir, tmp_path):
    alerts_df = activity_burst_stream(
        spark, awkward_dir, tmp_path, max_lateness_ms=HOUR_MS
    )
    assert_same_rows(
        collect_dicts(alerts_df),
        run_reference_sql(awkward_dir, "activity_burst_stream"),
    )
    initial_state_rows, final_state_rows = (
        entry["state_rows"] for entry in run_log(tmp_path)
    )
    assert final_state_rows < initial_state_rows / 10


def test_resend_limit_expires_deduplication_state_but_keeps_late_events(
    spark, tmp_path
):
    def make_page_view(seq, arrival_hours, ts):
        message = {"common": {"uid": "1", "os": "iOS"}, "ts": ts}
        return seq, START_MS + arrival_hours * HOUR_MS, None, json.dumps(message)

    batches = [
        [make_page_view(1, 0, 5), make_page_view(2, 0, 5), make_page_view(3, 9, 4)],
        [make_page_view(4, 9, 4), make_page_view(5, 9, 5)],
    ]
    for batch, expected_views in zip(batches, [2, 3], strict=True):
        source = write_tables(tmp_path / "source", {"page_log": batch})
        profiles_df = behavior_scores_stream(
            spark, source, tmp_path, resend_limit_ms=HOUR_MS
        )
        assert collect_sorted_tuples(profiles_df.select("pv")) == [(expected_views,)]


def test_relay_respects_table_pattern_start_seq_and_batch_size(spark, tmp_path):
    tables = [
        "user_info",
        "user_info",
        "order_info",
        "my_user_info",
        None,
        "user_info_sup_msg",
    ]
    for row in cdc_feed_rows(cdc_message(table, {}, HOUR_MS) for table in tables):
        write_tables(tmp_path / "source", {"cdc_feed": [row]})
    source = Inputs(str(tmp_path / "source"), files_per_batch=3)
    relayed_df = cdc_relay(
        spark, source, tmp_path / "target", table_pattern="user_.*", from_seq=2
    )
    assert collect_sorted_tuples(relayed_df.select("seq")) == [(2,), (5,), (6,)]
    assert [entry["batch"] for entry in run_log(tmp_path / "target")] == [0, 1]


@pytest.mark.parametrize("job", [log_identity_stream, cdc_relay, cdc_router])
def test_strict_mode_fails_stream_on_malformed_message(spark, awkward_dir, job):
    with pytest.raises(StreamingQueryException, match="unreadable message at seq"):
        job(spark, awkward_dir, strict=True)
    assert spark.streams.active == []


def test_application_prints_each_stream_and_restart_is_idempotent(
    spark, awkward_dir, tmp_path, capsys
):
    first_run_rows = collect_sorted_tuples(
        run_tagging_application(spark, awkward_dir, tmp_path, echo=3)
    )
    labels = {line.split("> ")[0] for line in capsys.readouterr().out.splitlines()}
    assert labels == {"user_tags", "behavior_scores", "order_scores"}
    assert (
        collect_sorted_tuples(run_tagging_application(spark, awkward_dir, tmp_path))
        == first_run_rows
    )


def test_application_writes_nothing_when_dimension_table_is_missing(
    spark, awkward_dir, tmp_path
):
    for table_path in awkward_dir.iterdir():
        if table_path.name != "base_trademark.parquet":
            (tmp_path / table_path.name).symlink_to(table_path)
    with pytest.raises(AnalysisException, match="base_trademark"):
        run_tagging_application(spark, tmp_path, tmp_path / "target")
    assert not (tmp_path / "target").exists()
