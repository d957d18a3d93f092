"""Test helpers for generating synthetic corpora and querying the sample tables."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tagloom.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key node group block cell words hits token tokens rank spans identity signature draw"
    " slot size content payload first length query score example turns redacted"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    """Generate a text of ``count`` space-separated synthetic words."""
    return " ".join(words(count, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs and add the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def query_duckdb(directory: Path, sql: str) -> list[dict]:
    """Run a DuckDB query over the corpus tables in a directory and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{directory / name}.parquet'")
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def get_executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_table(df: DataFrame, directory: Path, name: str) -> Path:
    """Write the DataFrame as a Parquet table under ``directory`` and return that directory."""
    df.write.parquet(str(directory / f"{name}.parquet"))
    return directory
