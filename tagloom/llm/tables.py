"""Corpus table schemas, loading, and deterministic sampling for model training."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tagloom.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

Folder = str | PathLike


def read_corpus_table(spark: SparkSession, source: Folder, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``source``, keeping only the columns in its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(str(source), f"{name}.parquet")
    )


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes, regardless of partitioning."""
    normalized_hash = pmod(xxhash64(*keys), lit(1 << 52)) / (1 << 52)
    # Pre-filter to keep the final sort small, regardless of the number of input partitions.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, *keys)
        .limit(max_rows)
    )
