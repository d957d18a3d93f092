"""Helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tagloom import catalog
from tagloom.session import run_concurrently
from tagloom.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]


def batch_job_params(names: Sequence[str], batch_size: int = 4) -> list:
    """Batch job names into pytest parameters. Small jobs are mostly idle, so they share a test."""
    batches = (
        names[start : start + batch_size] for start in range(0, len(names), batch_size)
    )
    return [pytest.param(batch, id="+".join(batch)) for batch in batches]


def check_jobs_concurrently(
    spark, check: Callable, source_dir: Path, names: Sequence[str]
) -> None:
    """Run ``check(spark, source_dir, name)`` concurrently for each job name."""
    run_concurrently(
        spark, *(partial(check, spark, source_dir, name) for name in names)
    )


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a SQL DDL schema."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE TABLE shape ({schema})")
        arrow_schema = pa.table(connection.sql("FROM shape")).schema
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows."""
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(source_dir: Path, tables: Tables) -> Path:
    """Append one Parquet file to each given table. Create any other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = source_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            pq.write_table(arrow_table(tables.get(name, ()), schema), part_file)
    return source_dir


def cdc_message(table: str, after: dict | None, ts_ms: int | None, **envelope) -> str:
    """Build a JSON CDC message for a table in the shop database."""
    source = {"db": "shop", "table": table}
    message = {
        "before": None,
        "after": after,
        "source": source,
        "op": "c",
        "ts_ms": ts_ms,
    }
    return json.dumps(message | envelope, ensure_ascii=False)


def cdc_feed_rows(values: Iterable[str | None], first_seq: int = 1) -> list[tuple]:
    """Convert messages to CDC feed rows with consecutive sequence numbers."""
    return [(seq, 0, value) for seq, value in enumerate(values, first_seq)]


def run_sql(source_dir: Path, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = source_dir / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_reference_sql(source_dir: Path, name: str) -> list[dict]:
    """Run the named reference SQL file from the library and return its rows."""
    return run_sql(source_dir, catalog.get_job_sql(name))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def sum_plan_metric(df: DataFrame, node_type: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric over nodes of the given type in the executed plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name.startswith(node_type):
            total += node.metrics().apply(metric).value()
    return total


def run_log(target: Path) -> list[dict]:
    """Return a job's run log entries, oldest first."""
    entries = [
        json.loads(path.read_text()) for path in (target / "run_log").glob("*.json")
    ]
    return sorted(entries, key=lambda entry: entry["at"])


def assert_same_rows(
    actual: list[dict], expected: list[dict], json_column: str | None = None
):
    """Compare results as multisets, with a float tolerance and ``json_column`` parsed as JSON."""

    def normalize_rows(rows: list[dict]) -> list[dict]:
        if json_column:
            rows = [
                row | {json_column: _normalize_json(row[json_column])} for row in rows
            ]
        return sorted(
            rows,
            key=lambda row: [repr(v) for v in row.values() if type(v) is not float],
        )

    assert len(actual) == len(expected)
    for got, wanted in zip(
        normalize_rows(actual), normalize_rows(expected), strict=True
    ):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _normalize_json(text: str) -> list:
    return sorted(json.loads(text).items())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
