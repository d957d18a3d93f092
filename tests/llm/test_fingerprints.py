"""Check that parsing is locally consistent and that similarity approximates the Jaccard index."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import consistent_parsing
from tagloom.llm.consistent_parsing import parse
from tagloom.llm.fingerprints import (
    MIN_LEVEL,
    fingerprint_texts,
    fingerprint_similarity,
    phrases,
    with_fingerprints,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def phrases_of(text: bytes, min_level: int = 1) -> set[tuple]:
    return {
        (parsed.level, *span)
        for parsed in parse([text], min_level)
        for span in zip(
            parsed.start.tolist(),
            parsed.end.tolist(),
            parsed.name.tolist(),
            strict=True,
        )
    }


@pytest.mark.parametrize("shift", [1, 2, 37, 1000])
def test_inner_phrases_are_shift_invariant(shift):
    passage = generate_text(3000, 1).encode()
    padding = random.Random(shift).randbytes(shift)
    shifted_phrases = phrases_of(padding + passage + padding)
    for level in range(1, 6):
        margin = 12 * 3**level
        inner_phrases = {
            (level, start + shift, end + shift, phrase_hash)
            for phrase_level, start, end, phrase_hash in phrases_of(passage)
            if phrase_level == level
            and margin <= start
            and end <= len(passage) - margin
        }
        assert inner_phrases and inner_phrases <= shifted_phrases


@given(st.lists(st.text("ab é", max_size=60).map(str.encode), max_size=5))
def test_parsing_is_batch_independent_and_each_level_covers_text(texts):
    assert fingerprint_texts(texts) == [fingerprint_texts([text])[0] for text in texts]
    assert len(set(fingerprint_texts(texts))) == len(set(texts))
    content_by_hash = {}
    for text in texts:
        sorted_phrases = sorted(phrases_of(text))
        for level in {phrase[0] for phrase in sorted_phrases}:
            assert (
                b"".join(
                    text[a:b]
                    for phrase_level, a, b, _ in sorted_phrases
                    if phrase_level == level
                )
                == text
            )
        for level, start, end, phrase_hash in sorted_phrases:
            assert (
                content_by_hash.setdefault((level, phrase_hash), text[start:end])
                == text[start:end]
            )


def test_long_runs_and_long_texts_are_not_truncated(monkeypatch):
    assert len(phrases_of(b"a" * 100_000)) == 1
    assert max(phrases_of(b"ab" * 100_000))[0] <= 4
    monkeypatch.setattr(consistent_parsing, "WINDOW", 1000)
    text = generate_text(2000, 1).encode()
    assert sum(
        end - start for level, start, end, _ in phrases_of(text) if level == 1
    ) == len(text)
    assert fingerprint_texts([text]) != fingerprint_texts([text[:-1] + b"!"])


@given(
    st.lists(st.tuples(st.sampled_from(b"ab c"), st.integers(1, 9))), st.integers(1, 20)
)
def test_window_size_does_not_affect_phrases_of_repeated_bytes(runs, window):
    text = b"".join(bytes([byte]) * length for byte, length in runs * 3)
    expected = phrases_of(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(consistent_parsing, "WINDOW", window)
        assert phrases_of(text) == expected


@pytest.mark.parametrize("window", [3, 64, 1001])
def test_window_size_does_not_affect_phrases_or_fingerprints(window, monkeypatch):
    texts = [
        b"a",
        generate_text(1000, 1).encode(),
        b"",
        b"ab" * 900,
        b"a" * 2000,
        b"xyz",
    ]
    expected = list(map(phrases_of, texts)), fingerprint_texts(texts)
    monkeypatch.setattr(consistent_parsing, "WINDOW", window)
    assert (list(map(phrases_of, texts)), fingerprint_texts(texts)) == expected


def test_similarity_approximates_jaccard_index(spark):
    text = generate_text(2000, 1)
    other_text = generate_text(2000, 2)
    pairs = [
        (text, other_text[:offset] + text[offset + 7 :])
        for offset in (0, 1000, 4000, 8000, 12_000)
    ]
    df = with_fingerprints(
        create_df(spark, pairs, "a string, b string"), {"x": "a", "y": "b"}
    )
    for a, b, estimate in df.select(
        "a", "b", fingerprint_similarity("x", "y")
    ).collect():
        hashes_a, hashes_b = (
            {p[3] for p in phrases_of(doc.encode(), MIN_LEVEL)} for doc in (a, b)
        )
        assert estimate == pytest.approx(
            len(hashes_a & hashes_b) / len(hashes_a | hashes_b), abs=0.12
        )
    assert "Exchange" not in get_executed_plan(df)


def test_fingerprints_handle_edge_cases(spark):
    long_text = generate_text(400_000, 1)
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", "a"),
        ("a", "a"),
        ("a", "b"),
        (long_text, long_text),
    ]
    pairs_df = with_conflicting_columns(create_df(spark, pairs, "a string, b string"))
    df = with_fingerprints(pairs_df, {"row": "a", "a": "b"})
    actual = df.select(df.row == df.a, fingerprint_similarity("row", "a")).collect()
    assert actual == [
        (True, 1),
        (False, 0),
        (True, 1),
        (True, 1),
        (False, 0),
        (True, 1),
    ]
    assert (
        with_fingerprints(documents(spark, []), {"fingerprint": "text"}).collect() == []
    )


def test_phrase_hashes_detect_shared_passage(spark):
    passage = generate_text(200, 1)
    texts = {
        1: generate_text(50, 2) + passage,
        2: passage + generate_text(70, 3),
        3: generate_text(300, 4),
        None: None,
    }
    phrase_rows = phrases(documents(spark, texts.items())).collect()
    hashes = {
        doc_id: {row.name for row in phrase_rows if row.doc_id == doc_id}
        for doc_id in texts
    }
    assert (
        hashes[1] & hashes[2]
        and not hashes[3] & (hashes[1] | hashes[2])
        and not hashes[None]
    )
