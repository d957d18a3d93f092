"""Locally consistent parsing of texts into a hierarchy of hashed phrases.

Each level collapses every run of equal hashes into one hash, colours the sequence by deterministic
coin tossing (Cole and Vishkin), and starts a phrase at every local maximum of the colours
(Mehlhorn, Sundar and Uhrig, "Maintaining dynamic sequences under equality tests"). A boundary
depends on five hashes to its left and one to its right, so equal substrings have the same interior
phrases regardless of their position.

Short texts are batched into one array, with a mask marking where each starts. Long texts are
processed level by level in windows that carry over their last few hashes, which produces exactly
the same phrases.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from tagloom.llm.arrays import splitmix64, lengths_to_offsets, find_runs
from tagloom.llm.batches import chunk_by_size

# Approximate number of hashes processed at once. Bounds memory without affecting the phrases.
WINDOW = 128 << 10

# Enough rounds to reduce 64-bit hashes to six colours.
_COIN_TOSS_ROUNDS = 4
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))

# Hashes and their starting byte offsets.
_HashesAndOffsets = tuple[np.ndarray, np.ndarray]


class Phrases(NamedTuple):
    """A columnar batch of phrases from one level. ``text`` is a text index, ``name`` a hash."""

    level: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray


def parse(texts: Sequence[bytes], min_level: int) -> Iterator[Phrases]:
    """Yield the phrases at ``min_level`` and above, each with its text index and byte span.

    Phrase length roughly triples with each level. If a text reduces to a single phrase below
    ``min_level``, that phrase is yielded.
    """
    # Large enough for a batch of short texts, or for a window plus the previous one's carry-over.
    max_length = min(sum(map(len, texts)), 2 * WINDOW + 32)
    powers = [
        np.full(max_length, pow(_HASH_BASE, sign, 1 << 64), np.uint64).cumprod()
        for sign in (1, -1)
    ]
    short_indices = (
        number for number, text in enumerate(texts) if 0 < len(text) <= WINDOW
    )
    for indices in chunk_by_size(
        short_indices, lambda number: len(texts[number]), WINDOW
    ):
        for phrases in _parse_batch(
            [texts[number] for number in indices], min_level, powers
        ):
            yield phrases._replace(text=np.take(indices, phrases.text))
    for number, text in enumerate(texts):
        if len(text) > WINDOW:
            yield from _parse_windowed(number, text, min_level, powers)


def _parse_windowed(
    number: int, text: bytes, min_level: int, powers: Sequence[np.ndarray]
) -> Iterator[Phrases]:
    data = np.frombuffer(text, np.uint8)
    size = len(text)
    window_offsets = (
        np.arange(i, min(i + WINDOW, size)) for i in range(0, size, WINDOW)
    )
    windows = ((_BYTE_HASHES[data[offsets]], offsets) for offsets in window_offsets)
    for level in count(1):
        hashes, starts = map(
            np.concatenate, zip(*_parse_next_level(windows, powers), strict=True)
        )
        chunks = [slice(i, i + WINDOW) for i in range(0, len(hashes), WINDOW)]
        if level >= min_level or len(hashes) == 1:
            columns = (
                np.full(len(hashes), number),
                starts,
                np.append(starts[1:], size),
                hashes,
            )
            yield from (
                Phrases(level, *(column[chunk] for column in columns))
                for chunk in chunks
            )
        if len(hashes) == 1:
            return
        windows = [(hashes[chunk], starts[chunk]) for chunk in chunks]


def _parse_next_level(
    windows: Iterable[_HashesAndOffsets], powers: Sequence[np.ndarray]
) -> Iterator[_HashesAndOffsets]:
    """Stream one text's next-level phrases, yielding each once later input cannot change it."""
    symbols = np.zeros(0, np.uint64)
    lengths = np.zeros(0, np.uint64)
    starts = np.zeros(0, np.int64)
    pending_start = 0
    for new_symbols, new_starts in windows:
        symbols = np.append(symbols, new_symbols)
        starts = np.append(starts, new_starts)
        run_starts = find_runs(symbols)[0]
        lengths = np.add.reduceat(
            np.append(lengths, np.ones_like(new_symbols)), run_starts
        )
        symbols = symbols[run_starts]
        starts = starts[run_starts]

        hashes = _hash_runs(symbols, lengths)
        is_text_start = np.arange(len(symbols)) == 0
        peaks = _find_phrase_starts(
            _compute_colours(hashes, is_text_start), is_text_start
        )
        boundaries = np.append(pending_start, peaks[peaks > pending_start])
        phrases = (
            _hash_phrases(hashes[pending_start:], boundaries - pending_start, *powers),
            starts[boundaries],
        )
        # The last run may continue in the next window, so a boundary just before it can still move.
        n_finalized = np.count_nonzero(boundaries[1:] < len(hashes) - 2)
        yield tuple(column[:n_finalized] for column in phrases)

        carry_from = max(boundaries[n_finalized] - _COIN_TOSS_ROUNDS, 0)
        symbols = symbols[carry_from:]
        lengths = lengths[carry_from:]
        starts = starts[carry_from:]
        pending_start = boundaries[n_finalized] - carry_from
    yield tuple(column[n_finalized:] for column in phrases)


def _parse_batch(
    texts: Sequence[bytes], min_level: int, powers: Sequence[np.ndarray]
) -> Iterator[Phrases]:
    offsets = lengths_to_offsets(list(map(len, texts)))
    hashes = _BYTE_HASHES.take(np.frombuffer(b"".join(texts), np.uint8))
    starts = np.arange(len(hashes), dtype=np.int32)
    is_text_start = np.zeros(len(hashes), bool)
    is_text_start[offsets[:-1]] = True
    for level in count(1):
        run_starts, hashes = _collapse_runs(hashes, is_text_start)
        is_text_start = is_text_start[run_starts]
        boundaries = _find_phrase_starts(
            _compute_colours(hashes, is_text_start), is_text_start
        )
        hashes = _hash_phrases(hashes, boundaries, *powers)
        starts = starts[run_starts[boundaries]]
        is_text_start = is_text_start[boundaries]

        is_root = is_text_start & np.append(is_text_start[1:], True)
        if level >= min_level or is_root.any():
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            ends = np.minimum(np.append(starts[1:], offsets[-1]), offsets[text_idx + 1])
            columns = (
                text_idx,
                starts - offsets[text_idx],
                ends - offsets[text_idx],
                hashes,
            )
            yield Phrases(
                level, *(x if level >= min_level else x[is_root] for x in columns)
            )
        if is_root.all():
            return
        if is_root.any():
            hashes = hashes[~is_root]
            starts = starts[~is_root]
            is_text_start = is_text_start[~is_root]


def _collapse_runs(
    hashes: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each run of equal hashes, so that neighbours differ."""
    is_run_start = is_text_start.copy()
    is_run_start[1:] |= hashes[1:] != hashes[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, _hash_runs(
        hashes[run_starts], np.diff(run_starts, append=len(hashes))
    )


def _hash_runs(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = symbols.copy()
    repeated = np.flatnonzero(lengths > 1)
    hashes[repeated] = splitmix64(
        symbols[repeated] + lengths[repeated].astype(np.uint64)
    )
    return hashes


def _compute_colours(hashes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Colour each value by the index and value of the lowest bit differing from its predecessor."""
    colours = hashes
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = np.empty_like(colours)
        np.bitwise_xor(colours[1:], colours[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    return colours


def _find_phrase_starts(colours: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the indices of text starts and of local colour maxima that do not end a text."""
    is_boundary = is_text_start.copy()
    inner = colours[1:-1]
    is_boundary[1:-1] |= (
        (inner > colours[:-2]) & (inner > colours[2:]) & ~is_text_start[2:]
    )
    return np.flatnonzero(is_boundary)


def _hash_phrases(
    hashes: np.ndarray,
    boundaries: np.ndarray,
    powers: np.ndarray,
    inverse_powers: np.ndarray,
) -> np.ndarray:
    """Compute a polynomial hash of each phrase, normalized to be independent of its position."""
    prefix_sums = (hashes * powers[: len(hashes)]).cumsum()[
        np.append(boundaries[1:], len(hashes)) - 1
    ]
    return splitmix64(
        np.diff(prefix_sums, prepend=np.uint64(0)) * inverse_powers[boundaries]
    )
