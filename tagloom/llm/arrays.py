"""NumPy helpers for executor code: hashing, run detection and shuffle data compression."""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    for start, length in zip(*find_runs(values[order]), strict=True):
        yield int(values[order[start]]), order[start : start + length]


def compress_ints(numbers: Sequence[int] | np.ndarray, dtype: str = "<u4") -> bytes:
    """Compress integers with zstd, byte-shuffling them first so small values compress better."""
    values = np.ascontiguousarray(numbers, dtype)
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_ints(compressed: bytes, dtype: str = "<u4") -> np.ndarray:
    """Decompress the output of :func:`compress_ints`."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def compress_texts(texts: Sequence[bytes]) -> bytes:
    """Compress many short UTF-8 strings, each terminated by 0xFF, which never occurs in UTF-8."""
    return zstandard.compress(b"\xff".join([*texts, b""]))


def decompress_texts(compressed: bytes) -> list[bytes]:
    """Decompress the output of :func:`compress_texts`."""
    return zstandard.decompress(compressed).split(b"\xff")[:-1]
