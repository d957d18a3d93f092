"""A byte-level BPE vocabulary, loaded from a tiktoken rank file."""

import os
import re
import sys
from base64 import b64decode
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import regex
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder keeps a backtracking entry per character of a whitespace run, and fails at a million.
# Consuming the run in chunks first, while at least two characters remain, gives the same matches.
_WHITESPACE_RUN_PATTERN = r"\s+(?!\S)"
_WHITESPACE_CHUNKS_PATTERN = r"(?:\s{1024}(?=\s\s))*"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, and the pre-tokenizer regex whose matches are encoded separately.

    A token's id is also its merge rank. The vocabulary size is independent of the corpus, so it is
    shipped to every task.
    """

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    def encoder(self, special_tokens: Sequence[str] = ()) -> tiktoken.Encoding:
        """Build an encoder, assigning ``special_tokens`` the ids after the last regular token."""
        return tiktoken.Encoding(
            "ranks",
            pat_str=self.pattern.replace(
                _WHITESPACE_RUN_PATTERN,
                _WHITESPACE_CHUNKS_PATTERN + _WHITESPACE_RUN_PATTERN,
            ),
            mergeable_ranks={token: rank for rank, token in enumerate(self.tokens)},
            special_tokens={
                text: rank for rank, text in enumerate(special_tokens, len(self.tokens))
            },
        )


def make_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into the same pre-tokens as the encoder.

    The two regex engines may support different Unicode versions. Characters that are letters or
    numbers only in the newer version are treated as symbols, as they are by the encoder.
    """
    compiled = regex.compile(pattern)
    unsupported = _find_unsupported_code_points()
    replacements = dict.fromkeys(unsupported, "\N{REPLACEMENT CHARACTER}")
    maybe_unsupported_re = re.compile(
        f"[^\0-{chr(min(unsupported, default=sys.maxunicode + 1) - 1)}]"
    )

    def pre_tokenize(text: str) -> list[str]:
        if text.isascii() or not maybe_unsupported_re.search(text):
            return compiled.findall(text)
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(text.translate(replacements))
        ]

    return pre_tokenize


def load_vocabulary(path: str | os.PathLike | None = None) -> Vocabulary:
    """Load a file with one base64 token and its rank per line, by default from ``TOKENIZER_DIR``.

    The file is only needed on the driver.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
    fields = path.read_bytes().split()
    tokens = dict(zip(map(int, fields[1::2]), map(b64decode, fields[::2]), strict=True))
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} must count up from 0 without gaps")
    return Vocabulary([tokens[rank] for rank in range(len(tokens))])


@cache
def _find_unsupported_code_points() -> frozenset[int]:
    """Return code points that ``regex`` treats as letters or numbers but the encoder does not."""
    probe = Vocabulary([bytes([byte]) for byte in range(256)], r"[\p{L}\p{N}]")
    regex_chars = "".join(
        regex.findall(probe.pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    encoder_chars = bytes(probe.encoder().encode_ordinary(regex_chars)).decode()
    return frozenset(map(ord, set(regex_chars) - set(encoder_chars)))
