"""Chat formatting with loss masks aligned by byte offset.

Each conversation is rendered in full and encoded once. Token byte spans are derived from token
lengths, and binary search finds the tokens inside each turn's span. The template's markers are
special tokens, so no token crosses the boundary of a turn's text.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_type

from tagloom.llm.arrays import lengths_to_offsets
from tagloom.llm.batches import limit_arrow_batch_size
from tagloom.llm.chat_template import ChatTemplate
from tagloom.llm.vocabulary import Vocabulary
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.operators.timeline import Timeline, RunningSum

DEFAULT_TEMPLATE = ChatTemplate()

_EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
# These keys order any two distinct turns. They are compact because the partition boundaries of a
# huge conversation must stay small.
_TURN_SORT_KEYS = ("unnumbered", "turn", "role", "opening", "text_hash")
# Fixed per-turn overhead on top of role and text, so that segments of empty turns are also bounded.
_TURN_OVERHEAD_BYTES = 64


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = False,
    segment_bytes: int = 4 << 20,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``segment``, the rendered ``text``, its ``token_ids`` and a ``loss_mask``
    that covers the texts of ``loss_roles``, plus their end markers if ``learn_turn_end`` is set.
    Marker ids follow the last id in the vocabulary.

    ``segment`` is null unless a conversation exceeds ``segment_bytes``, which is far larger than
    any context window. Such a conversation is split at turn boundaries and distributed across
    tasks; concatenating its segments in ascending order reproduces it exactly.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text prefix, then text hash. Duplicate rows are kept as separate turns. Rows with a
    null id form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    loss_suffix_bytes = len(template.turn_end.encode()) if learn_turn_end else 0

    @arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def format_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder(template.markers)
        tokens = (*vocabulary.tokens, *map(str.encode, template.markers))
        token_lengths = np.array(list(map(len, tokens)))

        def build_example(conversation):
            text, spans = template.render(
                (turn["role"], turn["text"]) for turn in conversation
            )
            ids = np.array(encoder.encode(text, allowed_special="all"), np.int32)
            loss_spans = np.array(spans)[
                [turn["role"] in loss_roles for turn in conversation]
            ]
            mask = token_span_mask(
                lengths_to_offsets(token_lengths[ids]),
                loss_spans + (0, loss_suffix_bytes),
            )
            return {"text": text, "token_ids": ids, "loss_mask": mask}

        for conversations in batches:
            yield pa.array(map(build_example, conversations.to_pylist()), _EXAMPLE_TYPE)

    sorted_turns_expr = (
        f"sort_array(collect_list(struct({', '.join(_TURN_SORT_KEYS)}, text)))"
    )
    return (
        _assign_segments(limit_arrow_batch_size(turns), segment_bytes)
        .groupBy("conv_id", "segment")
        .agg(expr(sorted_turns_expr).alias("turns"))
        # The generator stops Spark from re-running this UDF for each column a downstream UDF reads.
        .select("conv_id", "segment", inline_outer(array(format_udf("turns"))))
    )


def token_span_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Flag tokens fully contained in one of the sorted spans. Token i ends at ``offsets[i + 1]``."""
    first = np.searchsorted(offsets, spans[:, 0], "left")
    stop = np.maximum(first, np.searchsorted(offsets, spans[:, 1], "right") - 1)
    start_counts, stop_counts = (
        np.bincount(idx, minlength=len(offsets)) for idx in (first, stop)
    )
    return (start_counts - stop_counts).cumsum()[:-1] > 0


def _assign_segments(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Add the sort key columns and a ``segment`` number to each turn."""
    keyed_turns = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    ).selectExpr(
        "*",
        "turn IS NULL AS unnumbered",
        "left(text, 32) AS opening",
        "xxhash64(text) AS text_hash",
        f"{_TURN_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text) AS size",
    )
    sizes = keyed_turns.groupBy(col("conv_id").alias("oversized")).agg(
        F.sum("size").alias("total")
    )
    oversized = broadcast_if_small(sizes.where(f"total > {max_bytes}"))
    null_segment = lit(None).cast("long")
    if oversized.isEmpty():
        return keyed_turns.withColumn("segment", null_segment)

    regular_turns, oversized_turns = (
        keyed_turns.join(oversized, expr("conv_id <=> oversized"), how)
        for how in ("left_anti", "left_semi")
    )
    with_row_ids = oversized_turns.withColumn("copy", monotonically_increasing_id())
    timeline = Timeline.of(with_row_ids, ["conv_id"], [*_TURN_SORT_KEYS, "copy"])
    segmented_turns = timeline.running(reached=RunningSum("size")).rows.selectExpr(
        *keyed_turns.columns, f"(reached - size) div {max_bytes} AS segment"
    )
    return regular_turns.withColumn("segment", null_segment).unionByName(
        segmented_turns
    )
