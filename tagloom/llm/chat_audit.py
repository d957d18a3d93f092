"""Decode formatted conversations from their tokens to verify what a model will be trained on."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from tagloom.llm.batches import Batches, iter_rows, limit_arrow_batch_size, map_batches
from tagloom.llm.chat import DEFAULT_TEMPLATE
from tagloom.llm.chat_template import ChatTemplate
from tagloom.llm.vocabulary import Vocabulary

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_DECODED_TYPE = pa.struct({"turns": pa.list_(_TURN_TYPE), "loss_text": pa.string()})
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}


def decode_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Add each example's decoded ``turns`` and the ``loss_text`` selected by its loss mask."""

    @arrow_udf(from_arrow_type(_DECODED_TYPE))
    def decode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        decode = vocabulary.encoder(template.markers).decode

        def decode_example(ids, mask):
            turns = template.parse(decode(ids.values.to_numpy().tolist()))
            loss_text = decode(ids.values.filter(mask.values).to_numpy().tolist())
            return {"turns": turns, "loss_text": template.unescape(loss_text)}

        for token_ids, masks in batches:
            yield pa.array(map(decode_example, token_ids, masks), _DECODED_TYPE)

    decoded = limit_arrow_batch_size(examples).withColumn(
        "turns", decode_udf("token_ids", "loss_mask")
    )
    return decoded.withColumns(
        {name: col("turns")[name] for name in ("turns", "loss_text")}
    )


def compute_conversation_digests(
    examples: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the :func:`decode_examples` output.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Segmented
    conversations are hashed incrementally, one segment at a time and in order.
    """
    transcript_expr = (
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    decoded = decode_examples(examples, vocabulary, template).selectExpr(
        "bigint(conv_id) AS conv_id",
        "segment",
        "bigint(size(turns)) AS n_turns",
        f"{transcript_expr} AS transcript",
        "bigint(length(loss_text)) AS loss_chars",
        "loss_text",
        "bigint(length(text)) AS formatted_chars",
    )
    unsegmented_digests = decoded.where("segment IS NULL").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
    segments = decoded.where("segment IS NOT NULL").repartition("conv_id")
    fields = [f"{name} bigint" for name in ("conv_id", *_COUNT_COLUMNS)]
    schema = ", ".join(fields + [f"{name} string" for name in _DIGEST_COLUMNS])
    sorted_segments = segments.sortWithinPartitions("conv_id", "segment")
    return unsegmented_digests.unionByName(
        map_batches(sorted_segments, _digest_segments, schema)
    )


def _digest_segments(batches: Batches) -> Batches:
    for conv_id, segments in groupby(iter_rows(batches), itemgetter("conv_id")):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: sha256() for name in _DIGEST_COLUMNS
        }
        for segment in segments:
            for name in counts:
                counts[name] += segment[name]
            for name, column in _DIGEST_COLUMNS.items():
                digests[name].update(segment[column].encode())
        yield pa.record_batch(
            {"conv_id": pa.array([conv_id], pa.int64())}
            | {name: [count] for name, count in counts.items()}
            | {name: [digest.hexdigest()] for name, digest in digests.items()}
        )
