"""Stress tests on synthetic texts made of one very long run of whitespace, letters or matches."""

from hashlib import sha256

import pytest

from tagloom.llm import bpe, quality
from tagloom.llm.chat import format_conversations
from tagloom.llm.chat_audit import compute_conversation_digests
from tagloom.llm.fingerprints import fingerprint_texts
from tagloom.llm.licenses import scan_licenses
from tagloom.llm.near_duplicates import DEFAULT_SIMILARITY
from tagloom.llm.secret_scan import DEFAULT_SCANNER, scan_secrets
from tests.llm.support import documents

RUN_LENGTH = 1_100_000
TEXTS = {
    1: " " * RUN_LENGTH + "x",
    2: "\n" * RUN_LENGTH,
    3: "z" * RUN_LENGTH,
    4: "Zy-" * 400_000,
    5: "😀" * 300_000,
}
DIGESTS = {doc_id: sha256(text.encode()).hexdigest() for doc_id, text in TEXTS.items()}


@pytest.fixture
def docs(spark):
    return documents(spark, TEXTS.items()).repartition(len(TEXTS))


def test_bpe_round_trips_long_runs(docs, vocabulary):
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert dict(decoded.selectExpr("doc_id", "sha2(decoded, 256)").collect()) == DIGESTS


def test_loss_masks_cover_long_runs(docs, vocabulary):
    turns = docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'assistant' AS role", "text"
    )
    digests = compute_conversation_digests(
        format_conversations(turns, vocabulary), vocabulary
    )
    assert dict(digests.select("conv_id", "loss_sha256").collect()) == DIGESTS


def test_detects_secret_and_license_after_long_runs(docs):
    suffixed_docs = docs.selectExpr(
        "doc_id", "text || ' token=hunter22 CC BY-NC' AS text"
    )
    last_spans = scan_secrets(suffixed_docs).selectExpr(
        "doc_id", "element_at(spans, -1)"
    )
    assert dict(last_spans.collect()) == {
        doc_id: ("assign", len(text) + 7, len(text) + 15)
        for doc_id, text in TEXTS.items()
    }
    offsets = scan_licenses(suffixed_docs).selectExpr(
        "doc_id", "flatten(matches.places)"
    )
    assert dict(offsets.collect()) == {1: [3], 2: [2], 3: [3], 4: [400_002], 5: [3]}


def test_finds_all_consecutive_matches(spark):
    repeats = 20_000
    df = documents(spark, [(1, "😀 token=hunter22 cc by nc " * repeats)]).repartition(1)
    redacted = df.select(DEFAULT_SCANNER.redacted("text")).first()[0]
    assert redacted == "😀 token=[REDACTED] cc by nc " * repeats
    offsets = scan_licenses(df).selectExpr("flatten(matches.places)").first()[0]
    assert offsets == list(range(3, 6 * repeats, 6))


def test_features_sketches_and_fingerprints_handle_long_runs():
    texts = [text.encode() for text in TEXTS.values()]
    assert len({row.tobytes() for row in quality.extract_text_features(texts)}) == len(
        texts
    )
    assert [sketch["n_shingles"] for sketch in DEFAULT_SIMILARITY.sketches(texts)] == [
        1,
        0,
        1,
        1,
        1,
    ]
    assert len(set(fingerprint_texts(texts))) == len(texts)
