"""Temperature sampling of sources, using block-level shuffling and per-source token budgets.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 preserves the corpus distribution, and 0 weights all sources equally. The exponent is found by
bisection.

Each source's documents are hashed into blocks, and the block order is permuted for every epoch.
A source is repeated for as many full epochs as its token budget allows, followed by one partial
epoch. Selecting a document only requires the cutoff of that last epoch, so texts are never sorted.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tagloom.functions.columns import ColumnOrName, as_column
from tagloom.operators.broadcasts import broadcast_if_small
from tagloom.session import store

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and size of a data mixture.

    ``evenness`` sets the target entropy of the weights, from 0 (corpus distribution) to 1
    (uniform). ``max_epochs`` limits how often any source is repeated and takes precedence over
    ``evenness``. ``budget`` is the number of tokens to sample. It defaults to the corpus size and
    is capped at ``max_epochs`` times the corpus size.
    """

    evenness: float = 0.7
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.evenness <= 1
            or self.max_epochs <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "need an evenness from 0 to 1, some epochs and no negative budget"
            )

    def tokens_from(self, corpus_size: float) -> float:
        """Return the number of tokens to sample from a corpus of ``corpus_size`` tokens."""
        return min(
            corpus_size if self.budget is None else self.budget,
            self.max_epochs * corpus_size,
        )


DEFAULT_TARGET = MixTarget()


def estimate_token_count(text: ColumnOrName = "text") -> Column:
    """Estimate tokens without a tokenizer, as the word count plus one end-of-text token."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long") + 1


def solve_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Return the exponent for the target entropy, raised if needed to satisfy ``max_epochs``.

    ``counts[i]`` is the number of sources with ``sizes[i]`` tokens.
    """
    if len(sizes) < 2:
        return 1.0
    budget = target.tokens_from(sizes @ counts)

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ counts

    def max_source_epochs(exponent: float) -> float:
        return (weights(exponent) * budget / sizes).max()

    target_entropy = entropy(1) + target.evenness * (entropy(0) - entropy(1))
    return max(
        _bisect_lower_bound(lambda exponent: entropy(exponent) <= target_entropy),
        _bisect_lower_bound(
            lambda exponent: max_source_epochs(exponent) <= target.max_epochs
        ),
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = DEFAULT_TARGET,
    tokens: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each ``source`` supplies its weighted share of the token budget.

    Returns one row each time a document is sampled, with the input columns, the source's
    ``weight``, the ``exponent``, the zero-based ``epoch`` and a ``position`` from 0 to 1. Ordering
    by position interleaves the blocks of all sources evenly. No source exceeds its budget or falls
    short by more than one document. The sample depends on ids and ``seed``, not on partitioning.

    ``tokens`` gives each row's token count and defaults to :func:`estimate_token_count`. Null
    counts, counts below 1, and null or empty texts count as 1. A null source is treated as its own
    source. Within a source, rows with duplicate or null ``doc_id`` are sampled together as one
    document. Input columns with the same names as the four added columns are overwritten. Empty
    input produces an empty result.
    """
    token_count = (
        estimate_token_count() if tokens is None else as_column(tokens).cast("long")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        struct("source").alias("key"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        greatest(token_count, lit(1)).alias("tokens"),
    )
    doc_sizes = store(keyed_docs.drop("row"))
    plan = _with_cutoffs(
        doc_sizes, broadcast_if_small(_compute_source_budgets(doc_sizes, target)), seed
    )

    cutoff = struct(col("stop_slot").alias("slot"), col("stop_draw").alias("draw"))
    added_columns = {
        "weight": col("weight"),
        "exponent": col("exponent"),
        "epoch": col("epoch"),
        "position": expr(
            "(epoch * blocks + slot + 0.5D) / (epochs * blocks + stop_slot + 1)"
        ),
    }
    return (
        keyed_docs.join(broadcast_if_small(plan), "key")
        .withColumn("epoch", explode(sequence(lit(0).cast("long"), "epochs")))
        .withColumn("slot", _block_position(col("epoch"), seed))
        .filter((col("epoch") < col("epochs")) | (struct("slot", "draw") < cutoff))
        .select(
            *(
                col("row")[name].alias(name)
                for name in docs.columns
                if name.lower() not in added_columns
            ),
            *(column.alias(name) for name, column in added_columns.items()),
        )
    )


def _bisect_lower_bound(predicate: Callable[[float], bool]) -> float:
    """Return the lowest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Return each source's weight, full ``epochs``, leftover tokens (``remain``) and block count."""
    totals = store(
        doc_sizes.groupBy("key").agg(
            F.sum("tokens").alias("size"), count("*").alias("n")
        )
    )
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2 T) distinct sizes.
    histogram = sorted(totals.groupBy("size").count().collect())
    sizes, counts = np.array(histogram, float).reshape(-1, 2).T
    exponent = solve_exponent(sizes, counts, target)
    weight = F.pow("size", exponent) / float(sizes**exponent @ counts)
    budget = F.round(weight * float(target.tokens_from(sizes @ counts))).cast("long")
    return totals.withColumn("budget", budget).select(
        "key",
        weight.alias("weight"),
        lit(exponent).alias("exponent"),
        expr("budget div size AS epochs"),
        expr("budget % size AS remain"),
        # About sqrt(n) blocks of sqrt(n) documents keeps both cutoff searches small.
        expr("shiftleft(1L, int(ceil(log2(n) / 2))) AS blocks"),
    )


def _block_position(epoch: Column, seed: int) -> Column:
    """Return the position of a document's block in an epoch's shuffled order.

    The block count is a power of two, so any odd multiplier yields a permutation.
    """
    block = pmod("draw", "blocks")
    factor, shift = (
        pmod(xxhash64(lit([seed, n]), "key", epoch), "blocks") for n in (0, 1)
    )
    return pmod(block * (2 * factor + 1) + shift, "blocks")


def _with_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Add the block and document at which each source's last epoch exceeds its budget."""
    last_epoch = doc_sizes.join(budgets, "key").withColumn(
        "slot", _block_position(col("epochs"), seed)
    )
    cutoff_block = broadcast_if_small(_find_first_over_budget(last_epoch, "slot"))
    cutoff_doc = _find_first_over_budget(
        last_epoch.drop("remain").join(cutoff_block, ["key", "slot"]), "draw"
    )
    return budgets.join(
        cutoff_block.selectExpr("key", "slot AS stop_slot"), "key"
    ).join(cutoff_doc.selectExpr("key", "draw AS stop_draw"), "key")


def _find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first ``order_col`` value whose cumulative tokens exceed ``remain``.

    In the result, ``remain`` is the budget left just before that value.
    """
    totals = df.groupBy("key", "remain", order_col).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - col("tokens")
    return (
        totals.withColumn("remain", col("remain") - preceding_tokens)
        .filter("remain >= 0 AND remain < tokens")
        .select("key", order_col, "remain")
    )
