"""Test WARC round trips, reading both whole archives and individual records by offset."""

from io import BytesIO

import pytest
import zstandard

from tagloom.llm import statements, warc
from tagloom.llm.queries import archived_pages
from tagloom.llm.tables import SCHEMAS, read_corpus_table
from tagloom.llm.warc_records import parse_records, render_record
from tagloom.operators import broadcasts
from tests.llm.support import generate_text, query_duckdb, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)


def pages(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, SCHEMAS["pages"]))


def test_job_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    expected = query_duckdb(source_dir, statements.ARCHIVED_PAGES_SQL)
    assert_same_rows(collect_dicts(archived_pages(spark, source_dir)), expected)


def test_each_record_decompresses_independently_with_leading_dictionary(
    spark, data_dir, tmp_path
):
    pages_df = read_corpus_table(spark, data_dir / "sf0.01", "pages")
    output_dir = tmp_path / "with space"
    html_by_id = dict(pages_df.select("page_id", "html").collect())
    bytes_with_dict = bytes_without_dict = 0
    for page_id, file, offset, length in warc.write_archives(
        pages_df, str(output_dir)
    ).collect():
        content = (output_dir / file).read_bytes()
        assert content[:4] == b"\x5d\x2a\x4d\x18"
        decompressor = zstandard.ZstdDecompressor(
            warc.read_dictionary(BytesIO(content))
        )
        decompressed = decompressor.decompress(
            content[offset : offset + length], allow_extra_data=False
        )
        (record,) = parse_records(BytesIO(decompressed))
        assert record["payload"].decode() == html_by_id.pop(page_id)
        bytes_with_dict += length
        bytes_without_dict += len(zstandard.compress(decompressed))
    assert not html_by_id and bytes_with_dict < 0.8 * bytes_without_dict
    assert warc.read_archives(spark, str(output_dir)).count() == pages_df.count()


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", broadcast_limit)
    # Synthetic inputs that mimic a record boundary and a header injection.
    boundary_payload = "\r\n\r\nWARC/1.1\r\n\0é😀"
    injected_url = "http://a.example/é\r\nWARC-Type: revisit"
    long_page = generate_text(500_000, 1)
    rows = [
        (None, "u", boundary_payload),
        (-1, None, None),
        (2, "", ""),
        *[(3, injected_url, boundary_payload)] * 2,
        (4, "u", long_page),
        (5, "u", long_page),
    ]
    warc.write_archives(pages(spark, rows).repartition(3), str(tmp_path / "out"))
    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        records_df.select("page_id", "url", "refers_to", "payload_bytes", "payload")
    ) == [
        (None, "u", 3, 21, None),
        (-1, "about:blank", None, 0, b""),
        (2, "about:blank", -1, 0, None),
        *[
            (
                3,
                "http://a.example/%C3%A9%0D%0AWARC-Type:%20revisit",
                None,
                21,
                boundary_payload.encode(),
            )
        ]
        * 2,
        (4, "u", None, len(long_page.encode()), long_page.encode()),
        (5, "u", 4, len(long_page.encode()), None),
    ]


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    output_dir = str(tmp_path / "out")
    warc.write_archives(
        pages(spark, rows), output_dir, warc.ArchiveSettings(min_revisit_bytes=3)
    )
    records = collect_sorted_tuples(
        warc.read_archives(spark, output_dir).select("page_id", "record_type")
    )
    assert [record_type for _, record_type in records] == ["response"] * 3 + ["revisit"]


def test_empty_table_and_existing_output_directory(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert warc.write_archives(pages(spark, []), output_dir).collect() == []
    assert warc.read_archives(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, []), output_dir)


def test_revisit_references_response_record_id():
    (response,) = parse_records(BytesIO(render_record("date", 1, "u", b"x")))
    revisit = render_record("date", 2, "v", b"x", {"page_id": 1, "url": "u"})
    assert f"WARC-Refers-To: {response['record_id']}\r\n".encode() in revisit


def test_rejects_corrupt_records():
    record = render_record("date", 1, "u", b"content")
    # Deliberately corrupt the record: truncate it, alter its payload, or prepend garbage.
    for corrupt_record in (
        record[:-6],
        record.replace(b"content\r", b"context\r"),
        b"junk" + record,
    ):
        with pytest.raises(ValueError, match="record"):
            list(parse_records(BytesIO(corrupt_record)))
