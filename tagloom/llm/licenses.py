"""License detection using an exact set-similarity join between text blocks and notice templates.

Tokens are word bigrams, which avoids false matches on scattered common words. A block matches a
template if it contains a given fraction of the template's tokens. Tokens are ordered by corpus
frequency, and the prefix, length and positional filters of PPJoin (Xiao et al., "Efficient
similarity joins for near duplicate detection") prune candidate pairs with no false negatives.
The scan uses only built-in Spark functions.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from tagloom.functions.columns import typed_literal, create_literal_df
from tagloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tagloom.session import store

# Matches runs of ASCII letters, digits and non-ASCII characters. A-Z must be lowercased first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    stride: int = 32,
) -> DataFrame:
    """Find the blocks of each ``text`` that contain at least ``threshold`` of a template's tokens.

    Blocks are sliding windows of ``2 * stride`` words that start every ``stride`` words, so every
    notice fits entirely in a block regardless of line wrapping. Templates must not be longer than
    ``stride`` words.

    Returns one row per input row with ``doc_id``, ``n_words`` and ``matches``, in text order. Each
    match has ``block_start`` (a zero-based word offset), ``label``, ``template``, ``containment``
    and ``places``, the word offsets of exact template matches. Each offset is reported once.

    Null or empty texts have no words and no matches. Rows with null or duplicate ids are scanned
    independently, other columns are ignored, and empty input produces an empty result.
    """
    template_tokens = {template: _word_bigrams(template.text) for template in templates}
    if not template_tokens or not all(
        0 < len(tokens) < stride for tokens in template_tokens.values()
    ):
        raise ValueError(f"give at least one template, each of 2 to {stride} words")
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*template_tokens.values()))

    scanned = store(_find_template_tokens(docs, vocabulary))
    hits = scanned.select("row", inline("hits"))
    ranks = _rank_tokens_by_frequency(hits, vocabulary)
    matches = _join_with_templates(
        _build_blocks(hits, ranks, stride),
        _build_prefix_index(spark, template_tokens, ranks, threshold),
        stride,
    )
    matches_by_row = matches.groupBy("row").agg(
        array_sort(collect_list("match")).alias("matches")
    )
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _word_bigrams(text: str) -> list[str]:
    words = re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return [" ".join(pair) for pair in pairwise(words)]


def _find_template_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Extract template tokens and their offsets. Other tokens do not affect containment."""
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})

    def build_bigram(word, offset):
        token = concat(word, lit(" "), get("words", offset + 1))
        return when(
            word.isin(first_words), struct(offset.alias("at"), token.alias("token"))
        )

    hits = F.filter(
        transform("words", build_bigram), lambda hit: hit["token"].isin(vocabulary)
    )
    tokenized = docs.select(
        "doc_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        hits.alias("hits"),
    )


def _rank_tokens_by_frequency(hits: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank template tokens by ascending corpus frequency. Collects at most one row per token."""
    counts = dict(hits.groupBy("token").count().collect())
    sorted_tokens = sorted(vocabulary, key=lambda token: counts.get(token, 0))
    return {token: rank for rank, token in enumerate(sorted_tokens)}


def _build_blocks(hits: DataFrame, ranks: Mapping[str, int], stride: int) -> DataFrame:
    """Return each block's sorted distinct token ``ranks`` and a map from word offset to rank."""
    entries = [{"token": token, "rank": rank} for token, rank in ranks.items()]
    rank_lookup = typed_literal(entries, "array<struct<token: string, rank: int>>")
    block_ids = expr(f"sequence(greatest(at div {stride} - 1, 0), at div {stride})")
    return (
        hits.join(broadcast(create_literal_df(hits.sparkSession, rank_lookup)), "token")
        .select("row", "at", "rank", explode(block_ids).alias("block"))
        .groupBy("row", "block")
        .agg(expr("map_from_entries(collect_list(struct(at, rank))) AS rank_at"))
        .withColumn("ranks", expr("sort_array(array_distinct(map_values(rank_at)))"))
    )


def _build_prefix_index(
    spark: SparkSession,
    template_tokens: Mapping[LicenseTemplate, list[str]],
    ranks: Mapping[str, int],
    threshold: float,
) -> DataFrame:
    """Index each template by enough of its rarest tokens that any match contains at least one."""
    entries = [
        {
            "label": template.label,
            "template": template.text,
            "wording": [ranks[token] for token in tokens],
            "wanted": sorted({ranks[token] for token in tokens}),
            "needed": math.ceil(Fraction(str(threshold)) * len(set(tokens))),
        }
        for template, tokens in template_tokens.items()
    ]
    fields = "label: string, template: string, wording: array<int>, wanted: array<int>, needed: int"
    return create_literal_df(
        spark, typed_literal(entries, f"array<struct<{fields}>>")
    ).selectExpr("*", "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS rank")


def _join_with_templates(
    blocks: DataFrame, prefix_index: DataFrame, stride: int
) -> DataFrame:
    """Return one ``match`` for each block and template pair that meets the threshold."""
    length_filter = "size(ranks) >= needed"
    positional_filter = "size(ranks) - position >= needed"
    exact_match_offsets = f"""
        filter(sort_array(map_keys(rank_at)), at -> at div {stride} = block
            AND transform(wording, (token, step) -> try_element_at(rank_at, at + step)) = wording)
    """
    match = struct(
        (col("block") * stride).alias("block_start"),
        "label",
        "template",
        (size("shared") / size("wanted")).alias("containment"),
        expr(exact_match_offsets).cast("array<bigint>").alias("places"),
    )
    return (
        blocks.select("*", posexplode("ranks").alias("position", "rank"))
        .join(broadcast(prefix_index), "rank")
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("shared", array_intersect("ranks", "wanted"))
        # Deduplicate pairs by keeping only the row joined on the rarest shared token.
        .filter("shared[0] = rank AND size(shared) >= needed")
        .select("row", match.alias("match"))
    )
