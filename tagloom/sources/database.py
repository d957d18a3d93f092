"""JDBC database access for reading dimension tables and writing tag tables."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tagloom.sources import files

FETCH_SIZE = 10_000

# Databases can only index string columns of bounded length.
_TEXT_KEY_TYPE = "VARCHAR(255)"


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL, Spark JDBC options and concurrent connection limit.

    If ``serves_dimensions`` is false, it is only a sink and dimension tables are read from files.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    serves_dimensions: bool = True

    @classmethod
    def embedded(cls, spark: SparkSession, directory: str) -> "Database":
        """Configure Spark's bundled Derby database in ``directory``, for single-process testing."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                "executors cannot reach an embedded database; name one to connect to"
            )
        path = files.qualify_path(spark, directory).removeprefix("file:")
        files.write_text(spark, f"{directory}.log", "")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}.log")
        # Disable predicate pushdown: Spark stores strings as CLOBs, which Derby cannot compare.
        return cls(f"jdbc:derby:{path};create=true", {"pushDownPredicate": "false"})

    def query(
        self, spark: SparkSession, sql: str, camel_case: bool = False
    ) -> DataFrame:
        """Run a query in the database, optionally converting column names to camelCase."""
        df = self._reader(spark).option("query", sql).load()
        return df.toDF(*map(_to_camel_case, df.columns)) if camel_case else df

    def table(
        self, spark: SparkSession, name: str, schema: str, key: str = "id"
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric key, resolving columns by name.

        Schema columns missing from the table are omitted, so only jobs that need them fail.
        """
        reader = self._reader(spark).option("dbtable", name)
        source_columns = {column.lower(): column for column in reader.load().columns}
        with self._connection(spark) as connection:
            quoted_key = _quote_identifier(connection, source_columns.get(key, key))
        bounds_query = f"SELECT MIN({quoted_key}) lo, MAX({quoted_key}) hi FROM {name}"
        lower_bound, upper_bound = self.query(spark, bounds_query).first()
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=key,
                lowerBound=int(lower_bound),
                upperBound=int(upper_bound),
                numPartitions=self.connections,
            )
        columns = (
            column
            for column in StructType.fromDDL(schema)
            if column.name in source_columns
        )
        return reader.load().select(
            *(
                col(column.name).cast(column.dataType).alias(column.name)
                for column in columns
            )
        )

    def append(self, df: DataFrame, name: str, key: str | None = None) -> None:
        """Append rows to a table, creating it with an indexable ``key`` column if it is missing."""
        properties = {**self.options, "numPartitions": str(self.connections)}
        if dict(df.dtypes).get(key) == "string":
            properties["createTableColumnTypes"] = f"{key} {_TEXT_KEY_TYPE}"
        df.write.jdbc(self.url, name, mode="append", properties=properties)

    def create(self, template_df: DataFrame, name: str, key: str) -> None:
        """Create a table with the template's schema and a unique index on ``key``, if missing."""
        self.append(template_df.limit(0), name, key)
        with self._connection(template_df.sparkSession) as connection:
            if not _has_unique_index(connection, name):
                index_spec = f"{name.rpartition('.')[2]}_key ON {name} ({_quote_identifier(connection, key)})"
                connection.createStatement().execute(
                    f"CREATE UNIQUE INDEX {index_spec}"
                )

    def upsert(
        self, df: DataFrame, name: str, key: str, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert rows by key and delete the rows matching ``deleted_keys``.

        Executors write a staging table in parallel, which the database applies in one transaction.
        The load is therefore atomic and safe to retry after any failure. Keys must be non-null and
        unique under the database's collation, which may ignore case or padding.
        """
        self.create(df, name, key)
        staging_table = f"{name}_load_{uuid.uuid4().hex[:12]}"
        staging_df = df.withColumn("load_keeps", lit(1))
        if deleted_keys is not None:
            staging_df = staging_df.unionByName(
                deleted_keys.select(key), allowMissingColumns=True
            )
        self.append(staging_df.limit(0), staging_table, key)
        try:
            self.append(staging_df, staging_table, key)
            with self._connection(df.sparkSession) as connection:
                key_col = _quote_identifier(connection, key)
                upsert_flag = _quote_identifier(connection, "load_keeps")
                columns = ", ".join(
                    _quote_identifier(connection, column) for column in df.columns
                )
                select_upserts = (
                    f"SELECT {columns} FROM {staging_table} WHERE {upsert_flag} = 1"
                )
                execute = connection.createStatement().execute
                execute(
                    f"DELETE FROM {name} WHERE {key_col} IN (SELECT {key_col} FROM {staging_table})"
                )
                execute(f"INSERT INTO {name} ({columns}) {select_upserts}")
        finally:
            with self._connection(df.sparkSession) as connection:
                connection.createStatement().execute(f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        """Yield a single-transaction connection for statements Spark's JDBC source cannot run."""
        properties = spark._jvm.java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": FETCH_SIZE, **self.options}
        return spark.read.format("jdbc").options(**options)


def _to_camel_case(name: str) -> str:
    return re.sub(r"_(\w)", lambda match: match[1].upper(), name.lower())


def _quote_identifier(connection, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return quote + column.replace(quote, 2 * quote) + quote


def _has_unique_index(connection, name: str) -> bool:
    metadata = connection.getMetaData()
    normalized_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    schema, _, table = normalized_name.rpartition(".")
    indexes = metadata.getIndexInfo(None, schema or None, table, True, True)
    try:
        return indexes.next()
    finally:
        indexes.close()
