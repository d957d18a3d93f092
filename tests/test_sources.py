"""Tests for sources and sinks: CSV, databases, topics and incrementally merged tables.

The broker address is a placeholder; the tests never connect to it.
"""

import json
from dataclasses import replace
from datetime import UTC, datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.types import StructType

from tagloom import cli
from tagloom.jobs.gender import gender_tag_daily
from tagloom.jobs.lookups import category_dimension, sku_dimension
from tagloom.sources import batches
from tagloom.sources.csv import export_csv
from tagloom.sources.database import Database
from tagloom.sources.inputs import Inputs, read_table
from tagloom.sources.outputs import Outputs
from tagloom.sources.schemas import DIMENSION_TABLES
from tagloom.sources.topics import KafkaTopic
from tests.support import create_df, collect_sorted_tuples

VERSIONED_SCHEMA = "k int, version int, tag string"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "😊",
        "null",
        "\\N",
    ]
    texts = [None, "x" * 100_000, *map("".join, product(tokens, repeat=3))]
    df = create_df(spark, enumerate(texts), "n int, middle string").selectExpr(
        "*", "middle AS last"
    )
    assert collect_sorted_tuples(
        export_csv(Outputs.of(spark, tmp_path), "texts", df)
    ) == collect_sorted_tuples(df)


@pytest.fixture(scope="module")
def database(spark, awkward_dir, tmp_path_factory):
    """Load the dimension tables into the embedded Derby database that ships with Spark.

    Column order is reversed, and the columns used only by the gender tag are dropped.
    """
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    embedded_db = Database("jdbc:derby:memory:shop;create=true", connections=3)
    for name in DIMENSION_TABLES:
        df = read_table(spark, awkward_dir, name).drop("affinity", "weight")
        embedded_db.append(
            df.select([column.upper() for column in df.columns[::-1]]), name
        )
    return embedded_db


@pytest.mark.parametrize("job", [category_dimension, sku_dimension])
def test_database_dimensions_match_file_dimensions(spark, awkward_dir, database, job):
    database_df = job(spark, Inputs("no-such-folder", database=database))
    assert collect_sorted_tuples(database_df) == collect_sorted_tuples(
        job(spark, awkward_dir)
    )


def test_job_fails_when_required_database_column_is_missing(
    spark, awkward_dir, database
):
    with pytest.raises(AnalysisException, match="affinity"):
        gender_tag_daily(spark, Inputs(str(awkward_dir), database=database))


def test_database_table_is_read_in_parallel(spark, database):
    assert database.table(spark, "sku_info", "id bigint").rdd.getNumPartitions() == 3


def test_database_query_can_convert_column_names_to_camel_case(spark, database):
    df = database.query(
        spark, "SELECT id, tm_name FROM base_trademark WHERE id = 0", True
    )
    assert df.first().asDict() == {"id": 0, "tmName": "TCL"}


def test_cli_reads_from_and_appends_to_database(spark, database, tmp_path):
    connections_path = tmp_path / "connections.json"
    connections_path.write_text(json.dumps({"database": {"url": database.url}}))
    io_args = [
        "--source=none",
        f"--target={tmp_path}",
        f"--connections={connections_path}",
    ]
    args = cli.build_parser().parse_args(
        ["sku_dimension", *io_args, "--append-to=skus"]
    )
    result = cli.run(spark, args)
    assert database.query(spark, "SELECT * FROM skus").count() == result.count() > 0


def test_repeated_upsert_keeps_one_row_per_key(spark, database, tmp_path):
    connections_path = tmp_path / "connections.json"
    connections_path.write_text(json.dumps({"database": {"url": database.url}}))
    io_args = [
        "--source=none",
        f"--target={tmp_path}",
        f"--connections={connections_path}",
    ]
    command = ["sku_dimension", *io_args, "--append-to=keyed", "--key=skuid"]
    for _ in range(2):
        result = cli.run(spark, cli.build_parser().parse_args(command))
    assert sorted(
        database.query(spark, "SELECT * FROM keyed").collect()
    ) == collect_sorted_tuples(result)


def test_upsert_supports_string_key(spark, database):
    for version in (1, 2):
        database.upsert(
            create_df(spark, [(1, version, "中")], VERSIONED_SCHEMA), "by_text", "tag"
        )
    assert database.query(spark, "SELECT * FROM by_text").collect() == [(1, 2, "中")]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, database):
    def read_stored_rows():
        return sorted(database.query(spark, "SELECT * FROM loaded").collect())

    database.upsert(
        create_df(spark, [(1, 1, "a"), (2, 1, "b")], VERSIONED_SCHEMA), "loaded", "k"
    )
    updates_df = create_df(spark, [(1, 2, None), (3, 1, "中")], VERSIONED_SCHEMA)
    deleted_keys_df = create_df(spark, [(2,)], "k int")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.upsert(updates_df.union(updates_df), "loaded", "k", deleted_keys_df)
    assert read_stored_rows() == [(1, 1, "a"), (2, 1, "b")]
    database.upsert(updates_df, "loaded", "k", deleted_keys_df)
    assert read_stored_rows() == [(1, 2, None), (3, 1, "中")]


def to_kafka_source_records(records_df):
    """Convert Kafka sink records to the schema returned by the Kafka source."""
    sent_at = datetime(2025, 5, 1, tzinfo=UTC)
    return records_df.selectExpr(
        "CAST('k' AS BINARY) AS key",
        "CAST(value AS BINARY) AS value",
        "topic",
        "3 AS partition",
        "2L AS offset",
        f"TIMESTAMP '{sent_at}' AS timestamp",
        "headers",
    )


def test_kafka_records_store_extra_columns_as_headers(spark):
    rows = [(7, "main", None, "中"), (8, "side", "t", None)]
    messages_df = create_df(
        spark, rows, "seq bigint, route string, table_name string, value string"
    )
    topic = Outputs(spark, "unused", "broker:9092").topic(
        "x", messages_df.schema, ["main", "side"]
    )
    records_df = topic.to_records(messages_df)
    assert collect_sorted_tuples(records_df.select("topic")) == [("main",), ("side",)]
    assert (
        collect_sorted_tuples(topic.from_records(to_kafka_source_records(records_df)))
        == rows
    )
    assert topic.read_options["subscribe"] == "main,side"


def test_kafka_records_without_headers_derive_seq_from_offset(spark):
    topic = KafkaTopic("broker:9092", "log")
    records_df = to_kafka_source_records(
        topic.to_records(create_df(spark, [("{}",)], "value string"))
    )
    messages_df = (
        Inputs("unused", topics={"page_log": topic})
        .topic("page_log")
        .from_records(records_df)
    )
    assert collect_sorted_tuples(messages_df) == [
        (2 * 65536 + 3, 1746057600000, "k", "{}")
    ]


def test_arrival_order_requires_seq_header_for_multiple_partitions(spark):
    topic = KafkaTopic("broker:9092", "log")
    ordered_topic = (
        Inputs("unused", topics={"page_log": topic})
        .in_arrival_order()
        .topic("page_log")
    )
    sequenced_df = create_df(spark, [(7, "{}")], "seq bigint, value string")
    assert (
        ordered_topic.from_records(
            to_kafka_source_records(topic.to_records(sequenced_df))
        )
        .first()
        .seq
        == 7
    )
    with pytest.raises(SparkRuntimeException, match="needs a seq header"):
        ordered_topic.from_records(
            to_kafka_source_records(topic.to_records(sequenced_df.drop("seq")))
        ).collect()


def test_kafka_options_are_safe_by_default_and_can_be_overridden():
    topic = KafkaTopic("broker:9092", "log")
    assert topic.read_options["startingOffsets"] == "earliest"
    assert topic.write_options["kafka.acks"] == "all"
    assert topic.write_options["kafka.enable.idempotence"] == "true"
    latest_offset_topic = replace(topic, options={"startingOffsets": "latest"})
    assert latest_offset_topic.read_options["startingOffsets"] == "latest"


def test_folder_topic_publish_is_idempotent_per_batch(spark, tmp_path):
    topic = Outputs.of(spark, tmp_path).topic("tags")
    assert collect_sorted_tuples(topic.read(spark)) == []
    for batch_id, text in [(0, "a"), (0, "a"), (1, "b")]:
        topic.publish(create_df(spark, [(text,)], "value string"), batch_id)
    assert collect_sorted_tuples(topic.read(spark)) == [("a",), ("b",)]


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL(VERSIONED_SCHEMA)
    keyed_table = Outputs.of(spark, tmp_path).keyed_table(
        "tags", schema, ["k"], ["version"]
    )
    return replace(keyed_table, fan_in=2)


def test_merge_keeps_latest_version_across_batches(spark, table):
    input_batches = [
        [(1, 5, "a"), (2, 1, "b")],
        [(1, 4, "late")],
        [],
        [(3, 1, "c")],
        [(2, 2, None)],
    ]
    for batch in [*input_batches, input_batches[0]]:
        table.merge(create_df(spark, batch, VERSIONED_SCHEMA))
    assert collect_sorted_tuples(table.read()) == [
        (1, 5, "a"),
        (2, 2, None),
        (3, 1, "c"),
    ]
    assert collect_sorted_tuples(
        table.look_up(create_df(spark, [(2,), (4,)], "k int"), before=4)
    ) == [(2, 1, "b")]


def test_lookup_pushes_down_small_key_sets_and_joins_large_ones(
    spark, table, capsys, monkeypatch
):
    table.merge(create_df(spark, [(k, 1, "a") for k in range(9)], VERSIONED_SCHEMA))
    keys_df = create_df(spark, [(2,), (4,)], "k int")
    table.look_up(keys_df, before=1).explain("formatted")
    assert "PushedFilters: [In(k, [2,4])]" in capsys.readouterr().out
    monkeypatch.setattr(batches, "MAX_PUSHED_KEYS", 1)
    assert collect_sorted_tuples(table.look_up(keys_df, before=1)) == [
        (2, 1, "a"),
        (4, 1, "a"),
    ]


def test_compaction_limits_number_of_batches_to_read(table):
    batch_ids = replace(table, fan_in=10).needed_batches(before=1203)
    assert batch_ids == [1202, 1201, 1200, 1199, 1099, 999]


def test_interrupted_merge_leaves_table_readable_and_can_be_retried(spark, table):
    table.merge(create_df(spark, [(1, 1, "old")], VERSIONED_SCHEMA))
    updates_df = create_df(spark, [(1, 2, "new")], VERSIONED_SCHEMA)
    with pytest.raises(SparkRuntimeException):
        table.store.write(1, updates_df.filter("assert_true(k = 0) IS NULL"))
    assert collect_sorted_tuples(table.read()) == [(1, 1, "old")]
    table.merge(updates_df)
    assert collect_sorted_tuples(table.read()) == [(1, 2, "new")]
