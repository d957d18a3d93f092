"""Jobs that run each corpus operator over the tables in a folder and return a row-level report."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    flatten,
    sha2,
    size,
    transform,
)

from tagloom.llm import bpe, mixing, quality, warc
from tagloom.llm.license_templates import KEY_PHRASES
from tagloom.llm.licenses import scan_licenses
from tagloom.llm.near_duplicates import find_near_duplicates
from tagloom.llm.secret_scan import SECRET_PATTERNS, SecretScanner, scan_secrets
from tagloom.llm.tables import Folder, read_corpus_table
from tagloom.llm.top_k import quantize, top_k
from tagloom.llm.vocabulary import load_vocabulary
from tagloom.session import store
from tagloom.sources.outputs import Outputs, Target

# Hold out a third of the documents from training so that accuracy can be measured.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"


def license_report(spark: SparkSession, source: Folder) -> DataFrame:
    """Report the licenses detected in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact key phrase matches.
    ``labels`` lists the labels of all matches, and ``score`` is their highest containment, or 0 if
    there are none.
    """

    def labels_expr(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    phrases = [phrase.text for phrase in KEY_PHRASES]
    exact_matches = F.filter(
        "matches", lambda m: m["template"].isin(phrases) & (size(m["places"]) > 0)
    )
    return (
        scan_licenses(read_corpus_table(spark, source, "documents"))
        .withColumn("base", exact_matches)
        .withColumn("places", flatten("base.places"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(places)) AS n_base",
            "array_min(places) AS first_word",
            "array_max(places) AS last_word",
            f"{labels_expr('base')} AS base_labels",
            f"{labels_expr('matches')} AS labels",
            "coalesce(array_max(matches.containment), 0D) AS score",
        )
    )


def nearest_vectors(
    spark: SparkSession, source: Folder, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding with an id divisible by ``query_stride``.

    Similarity is the inner product of vectors quantized to 1/256, so it is exact on any machine.
    """
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % query_stride == 0), vectors, k)


def archived_pages(
    spark: SparkSession, source: Folder, target: Target = None
) -> DataFrame:
    """Write all pages to the ``archives`` folder, then read them back and report each record."""
    folder = Outputs.of(spark, target).path("archives")
    warc.write_archives(read_corpus_table(spark, source, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_report(spark: SparkSession, source: Folder) -> DataFrame:
    """Report the offsets of secrets in each document, without exposing their values.

    ``spans`` lists every finding as ``kind:start:end``. The counts and ``base_sha256`` cover only
    pattern matches, which do not depend on how the entropy scan is tuned. Pattern spans cover the
    whole match, so an assignment's span starts at the variable name.
    """

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    docs = read_corpus_table(spark, source, "documents")
    return scan_secrets(docs, SecretScanner(whole_matches=True)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, source: Folder) -> DataFrame:
    """Score every document with a quality model trained without the ``held_out`` labels."""
    docs = read_corpus_table(spark, source, "documents")
    model = quality.train_quality_model(docs, training_labels(spark, source))
    return quality.score_quality(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {quality.MIN_QUALITY_SCORE}) AS predicted",
    )


def training_labels(spark: SparkSession, source: Folder) -> DataFrame:
    """Return the labels that are not in the holdout set."""
    return read_corpus_table(spark, source, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )


def near_duplicate_classes(spark: SparkSession, source: Folder) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read_corpus_table(spark, source, "documents"))


def token_round_trip(
    spark: SparkSession, source: Folder, ranks_path: Folder | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for verifying both steps."""
    vocabulary = load_vocabulary(ranks_path)
    decode = bpe.make_decoder(vocabulary)

    def sha256_digests(contents: pa.Array) -> list[str]:
        return [sha256(content).hexdigest() for content in contents.to_pylist()]

    def summarize_batch(encoded: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = encoded["token_ids"]
        return pa.record_batch(
            {
                "doc_id": encoded["doc_id"],
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "ids_sha256": sha256_digests(bpe.pack_token_ids(token_ids)),
                "decoded_sha256": sha256_digests(decode(token_ids)),
            }
        )

    docs = read_corpus_table(spark, source, "documents")
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return bpe.map_encoded(docs, vocabulary, summarize_batch, schema)


def source_mixture(spark: SparkSession, source: Folder) -> DataFrame:
    """Build a sampling plan with as many tokens as the corpus, in which no source dominates."""
    docs = read_corpus_table(spark, source, "documents")
    token_counts = docs.select(
        "doc_id", "source", mixing.estimate_token_count().alias("n_tokens")
    )
    return mixing.mix_sources(store(token_counts), tokens="n_tokens")
