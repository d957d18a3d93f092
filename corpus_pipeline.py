"""Pipeline that cleans, deduplicates, balances and tokenizes raw documents into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages but the last return only the columns of ``documents``. Nulls are propagated unless a stage
documents otherwise, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from tagloom.llm import bpe, quality
from tagloom.llm.mixing import mix_sources
from tagloom.llm.near_duplicates import drop_near_duplicates
from tagloom.llm.queries import training_labels
from tagloom.llm.secret_scan import DEFAULT_SCANNER
from tagloom.llm.tables import read_corpus_table
from tagloom.llm.vocabulary import load_vocabulary
from tagloom.session import store

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality classifier trained on ``labels``.

    Null text is treated as empty, and duplicate rows get the same prediction. If none of the
    documents are labelled, all are retained.
    """
    model = quality.train_quality_model(docs, training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs.select(*COLUMNS), model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Documents with no words never match others and are retained. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[REDACTED]`` and recompute ``n_chars`` where the text changed.

    All rows are retained, including duplicates. Rows with null text or no secrets are unchanged.
    """
    redacted_df = docs.select(
        *COLUMNS, DEFAULT_SCANNER.redacted("text").alias("redacted")
    )
    n_chars = expr("IF(redacted <=> text, n_chars, length(redacted))")
    return redacted_df.withColumns(
        {"text": col("redacted"), "n_chars": n_chars}
    ).select(*COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    A document sampled twice produces two identical rows. A null source is treated as its own
    source. Within a source, rows with equal or null ids are sampled together.
    """
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    encoded_df = bpe.encode(docs, load_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
