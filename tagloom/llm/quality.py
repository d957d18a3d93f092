"""A quality classifier: gradient-boosted trees over document-level text features."""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from tagloom.llm.batches import limit_arrow_batch_size, to_utf8_bytes
from tagloom.llm.boosting import BoostingSettings, Forest, fit_forest
from tagloom.llm.tables import sample_by_hash
from tagloom.session import store

MIN_QUALITY_SCORE = 0.5
DEFAULT_BOOSTING = BoostingSettings()

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_share": b".,;:",
    "shout_share": b"!?",
    "symbol_share": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()]
)

FEATURE_NAMES = (
    "bytes",
    "byte_entropy",
    "compressed_share",
    *_BYTE_CLASSES,
    "words",
    "bytes_per_word",
    "longest_word",
    "distinct_word_share",
    "single_word_share",
    "top_word_share",
    "stutter_share",
    "lines",
    "bytes_per_line",
    "distinct_line_share",
    "distinct_line_byte_share",
    "finished_line_share",
)


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of :data:`FEATURE_NAMES` per UTF-8 text. These are the model's only inputs."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [
        (
            *_byte_features(text, compressor),
            *_word_features(text),
            *_line_features(text),
        )
        for text in texts
    ]
    return np.array(rows, np.float32).reshape(len(texts), len(FEATURE_NAMES))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Uses a deterministic sample of at most ``max_training_rows`` labelled documents. Only their
    features are collected to the driver, not their text. Null ids and labels other than 0 and 1 are
    ignored, duplicate rows are dropped, and conflicting labels are both kept. With no training
    data, the model scores every text 0.5 and so rejects none.
    """

    @arrow_udf("array<float>")
    def text_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(extract_text_features(to_utf8_bytes(texts))), pa.list_(pa.float32())
        )

    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    )
    matched_labels = store(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(
        matched_labels, max_training_rows, "doc_id", "quality"
    )
    examples = (
        limit_arrow_batch_size(docs.select("doc_id", "text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_features("text").alias("values"))
        .distinct()
        .orderBy("doc_id", "quality", "values")
        .limit(max_training_rows)
        .toArrow()
    )
    features = examples["values"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(FEATURE_NAMES)),
        examples["quality"].to_numpy(),
        settings,
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column: the probability, from 0 to 1, that the text is of good quality.

    Each row is scored independently, using only its full text; null text is treated as empty. An
    existing ``score`` column is replaced, and empty input returns an empty result.
    """
    return limit_arrow_batch_size(docs).withColumn("score", _score(model))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``min_score``, columns unchanged."""
    return limit_arrow_batch_size(docs).filter(_score(model) >= min_score)


def _score(model: Forest) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(extract_text_features(to_utf8_bytes(texts))))

    return quality_score("text")


def _byte_features(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    n_bytes = max(len(text), 1)
    freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = freqs[freqs > 0]
    compressed_size = len(compressor.compress(text))
    return (
        len(text),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        compressed_size / n_bytes,
        *(_BYTE_CLASS_MASKS @ freqs),
    )


def _word_features(text: bytes) -> tuple:
    words = text.split()
    n_words = max(len(words), 1)
    counts = Counter(words)
    return (
        len(words),
        len(text) / n_words,
        max(map(len, counts), default=0),
        len(counts) / n_words,
        operator.countOf(counts.values(), 1) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
    )


def _line_features(text: bytes) -> tuple:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_lines = max(len(lines), 1)
    distinct_lines = set(lines)
    return (
        len(lines),
        len(text) / n_lines,
        len(distinct_lines) / n_lines,
        sum(map(len, distinct_lines)) / max(sum(map(len, lines)), 1),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
    )
