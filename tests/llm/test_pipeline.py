"""Test the output of each pipeline stage on a synthetic corpus with edge-case rows."""

from collections import Counter

import corpus_pipeline
from tagloom.llm.tables import SCHEMAS
from tagloom.session import store
from tests.llm.support import write_table, generate_text, with_conflicting_columns
from tests.support import create_df


def document_row(doc_id, text, source="web"):
    return doc_id, text, "en", source, len(text or "")


def test_each_stage_produces_expected_output(spark, tmp_path, vocabulary):
    clean = [
        document_row(n, generate_text(200 + n, n), "web" if n % 10 else "books")
        for n in range(60)
    ]
    # The spam and the password are synthetic test data.
    spam = [document_row(100 + n, "BUY!! " * (150 + 5 * n)) for n in range(30)]
    duplicates = [
        clean[0],
        document_row(200, clean[1][1]),
        document_row(201, clean[2][1] + " extra"),
    ]
    secret_template = generate_text(400, 500) + " password={} end"
    edge_cases = [
        document_row(300, secret_template.format("hunter22")),
        (None, generate_text(220, 501), None, None, None),
        document_row(301, generate_text(50_000, 502)),
    ]
    labels = [(row[0], int(row not in spam), 0) for row in clean + spam + edge_cases]
    source_dir = str(
        write_table(create_df(spark, labels, SCHEMAS["labels"]), tmp_path, "labels")
    )
    docs_df, results = (
        create_df(spark, clean + spam + duplicates + edge_cases, SCHEMAS["documents"]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, with_conflicting_columns(docs_df), source_dir))
        results.append([tuple(row) for row in docs_df.collect()])
    filtered, deduplicated, redacted, mixed, encoded = results

    assert Counter(filtered) == Counter(clean + duplicates + edge_cases)
    assert Counter(deduplicated) == Counter(clean + edge_cases)
    redacted_row = document_row(300, secret_template.format("[REDACTED]"))
    assert Counter(redacted) == Counter([*clean, redacted_row, *edge_cases[1:]])
    counts_before, counts_after = (
        Counter(row[3] for row in rows) for rows in (redacted, mixed)
    )
    assert set(mixed) < set(redacted) and counts_after["books"] > counts_before["books"]
    encode = vocabulary.encoder().encode_ordinary
    assert Counter(
        (doc_id, tuple(token_ids), count) for doc_id, token_ids, count in encoded
    ) == Counter(
        (doc_id, tuple(encode(text)), len(encode(text))) for doc_id, text, *_ in mixed
    )


def test_null_rows_pass_through_without_labels(spark, tmp_path):
    rows = [(None,) * 5, (1, "", None, None, 0)]
    write_table(create_df(spark, rows, SCHEMAS["documents"]), tmp_path, "documents")
    write_table(create_df(spark, [], SCHEMAS["labels"]), tmp_path, "labels")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id")
    assert encoded_df.collect() == [(None, [], 0), (1, [], 0)]


def test_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        write_table(create_df(spark, [], SCHEMAS[name]), tmp_path, name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
