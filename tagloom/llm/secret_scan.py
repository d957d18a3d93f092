"""Secret detection and redaction using regex patterns and sliding-window entropy.

The scan is a single expression of built-in Spark functions over each text, so it needs no shuffle.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tagloom.functions.columns import ColumnOrName, as_column, typed_literal


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format.

    The secret is capture ``group``, which must end the match and be at least ``min_length`` long.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule: flags runs of ``alphabet`` in which any ``window`` reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Twenty random characters average 3.4 bits of entropy per character in hex and 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=20, min_bits=3.7
    ),
)

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = {
    "words, numbers, identifiers and paths": (
        r"^(?:(?:(?:[A-Z]?[a-z]++)++|[A-Z]++)?+[0-9]*+(?:[+/_-]|$))++$"
    ),
    "UUIDs": r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "integrity hashes": r"^sha(?:256|384|512)-",
    "alphabets": r"(?i:abcdefghij|0123456789)",
    "placeholders": r"(?i:example|placeholder|changeme)",
}

# Sums of count * log2(count) use fixed point at this resolution to avoid drift over long runs.
_ENTROPY_RESOLUTION = 2.0**-32
_SUM_CHUNK_SIZE = 256


@dataclass(frozen=True)
class SecretScanner:
    """Secret detection rules. ``allowed`` suppresses entropy findings, never pattern matches.

    A pattern's span is its capture group, such as the value of an assignment. With
    ``whole_matches`` it is the whole match, including the variable name; the minimum length still
    applies to the group.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = tuple(ALLOW_LIST.values())
    whole_matches: bool = False

    def spans(self, text: ColumnOrName) -> Column:
        """Return secrets as structs of ``kind``, ``start`` and ``end``; empty for null text.

        Offsets are zero-based code points, and ends are exclusive. Spans are sorted by start, then
        by rule order (``shapes``, then ``classes``). Only spans of different kinds can overlap.
        """
        text = as_column(text)
        findings = [
            _find_pattern_secrets(text, rule, self.whole_matches)
            for rule in self.shapes
        ]
        findings += [
            _find_high_entropy_runs(text, rule, self.allowed) for rule in self.classes
        ]
        kinds = lit([rule.kind for rule in (*self.shapes, *self.classes)])

        def to_spans(secrets, rule_index):
            return transform(
                secrets,
                lambda secret: struct(
                    (secret["end"] - length(secret["value"])).alias("start"),
                    rule_index.alias("rule"),
                    secret["end"].alias("end"),
                ),
            )

        return transform(
            sort_array(flatten(transform(array(*findings), to_spans))),
            lambda span: struct(
                kinds[span["rule"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    def redacted(self, text: ColumnOrName, marker: str = "[REDACTED]") -> Column:
        """Replace secrets with ``marker``, merging overlapping and adjacent spans.

        Null text and text without secrets are returned unchanged.
        """
        text = as_column(text)
        return _bind(
            self.spans(text),
            lambda spans: when(
                size(spans) > 0, _redact_spans(text, spans, marker)
            ).otherwise(text),
        )


DEFAULT_SCANNER = SecretScanner()


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = DEFAULT_SCANNER
) -> DataFrame:
    """Return each input row's ``doc_id`` and the ``spans`` of the secrets in its full text.

    Null and empty texts have no spans. Rows with null or duplicate ids are scanned independently,
    other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", scanner.spans("text").alias("spans"))


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``run``.

    ``run`` must consist of characters from ``alphabet``. A window's entropy is
    ``log2(window) - sum(count * log2(count)) / window``. Each step changes two counts, so the sum
    is updated incrementally with two deltas. Returns null if the run is shorter than the window.
    """
    terms = [
        0,
        *(round(n * math.log2(n) / _ENTROPY_RESOLUTION) for n in range(1, window + 1)),
    ]
    term_deltas = typed_literal(
        [curr - prev for prev, curr in pairwise(terms)], "array<bigint>"
    )

    def make_state(counts, total, min_total):
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def min_window_sum(codes):
        def slide_window(acc, i):
            incoming = codes[i]
            outgoing = get(codes, i - window)
            counts = acc["counts"]
            delta = term_deltas[counts[incoming]] - coalesce(
                term_deltas[counts[outgoing] - 1], lit(0)
            )
            total = acc["total"] + delta
            next_state = make_state(
                transform(
                    counts,
                    lambda n, code: when(code == incoming, n + 1)
                    .when(code == outgoing, n - 1)
                    .otherwise(n),
                ),
                total,
                when(i >= window - 1, least(acc["lowest"], total)),
            )
            return when(incoming == outgoing, acc).otherwise(next_state)

        zero = lit(0).cast("long")
        null = lit(None).cast("long")
        initial_state = make_state(array_repeat(lit(0), len(alphabet)), zero, null)
        return aggregate(transform(codes, lambda _, i: i), initial_state, slide_window)[
            "lowest"
        ]

    codes = transform(split(run, ""), lambda char: instr(lit(alphabet), char) - 1)
    return math.log2(window) - _bind(codes, min_window_sum) * (
        _ENTROPY_RESOLUTION / window
    )


def _find_pattern_secrets(
    text: Column, rule: SecretPattern, whole_matches: bool
) -> Column:
    """Return one pattern's secrets, or its whole matches, as structs of ``value`` and ``end``."""

    def extract_secret(match):
        return regexp_extract(match["value"], rule.pattern, rule.group)

    matches = F.filter(
        _find_regex_matches(text, rule.pattern),
        lambda match: length(extract_secret(match)) >= rule.min_length,
    )
    if whole_matches:
        return matches
    return transform(
        matches, lambda match: match.withField("value", extract_secret(match))
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    """Return maximal runs of a character class with a high-entropy window, unless allow-listed."""

    def is_secret(run):
        entropy = max_window_entropy(
            run["value"], char_class.alphabet, char_class.window
        )
        is_allowed = (
            run["value"].rlike("|".join(allow_list)) if allow_list else lit(False)
        )
        return ~is_allowed & (entropy >= char_class.min_bits)

    run_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return F.filter(_find_regex_matches(text, run_pattern), is_secret)


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``value`` and ``end``.

    Spark does not return match offsets, so they are computed as cumulative sums of the lengths of
    the matches and the gaps between them.
    """

    def with_end_offsets(values):
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            values,
            _bind(lengths, _cumulative_sums),
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return _bind(regexp_extract_all(text, lit(pattern), 0), with_end_offsets)


def _cumulative_sums(numbers: Column) -> Column:
    """Compute cumulative sums, using chunk totals to limit the cost for texts with many matches."""

    def sum_slice(values, start, count):
        return aggregate(
            F.slice(values, start + 1, count), lit(0), lambda acc, x: acc + x
        )

    def prefix_sums(chunk_totals):
        return transform(
            numbers,
            lambda _, i: sum_slice(chunk_totals, 0, (i / _SUM_CHUNK_SIZE).cast("int"))
            + sum_slice(numbers, i - i % _SUM_CHUNK_SIZE, i % _SUM_CHUNK_SIZE + 1),
        )

    chunk_starts = sequence(lit(0), size(numbers), lit(_SUM_CHUNK_SIZE))
    return _bind(
        transform(
            chunk_starts, lambda start: sum_slice(numbers, start, _SUM_CHUNK_SIZE)
        ),
        prefix_sums,
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Join the text segments outside the spans, using ``marker`` as the separator.

    With starts and ends sorted independently, each such segment runs from an end to the next start.
    """
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    starts = concat(sort_array(spans["start"]), array(length(text)))
    gaps = F.filter(
        zip_with(
            ends,
            starts,
            lambda end, next_start: struct(
                end.alias("at"), (next_start - end).alias("size")
            ),
        ),
        lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == size(spans)),
    )

    def extract_segments(chars):
        return transform(
            gaps, lambda gap: array_join(F.slice(chars, gap["at"] + 1, gap["size"]), "")
        )

    return array_join(_bind(split(text, ""), extract_segments), marker)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
