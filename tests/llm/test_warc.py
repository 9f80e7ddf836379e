"""Tests for WARC round trips and intentionally corrupted archives. All pages are synthetic."""

from datetime import datetime
from io import BytesIO

import pytest
import zstandard

from smeltery.llm.warc import read_records, resolve_revisits, write_pages
from smeltery.llm.warc_format import (
    encode_record,
    read_archive,
    format_sha1_digest,
    write_archive,
)
from tests.llm.corpus import generate_text
from tests.support import bag

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string, doc_id string"
HANDWRITTEN_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Date: 2020-02-02T00:00:00Z\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def build_archive(count: int) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020-02-02",
    }
    write_archive(
        buffer := BytesIO(),
        (encode_record(fields, generate_text(n, 99).encode()) for n in range(count)),
    )
    return buffer.getvalue()


def test_archive_starts_with_dictionary_and_has_one_record_per_frame():
    content = build_archive(200)
    assert content[:4] == bytes.fromhex("5d2a4d18")
    records = list(read_archive(BytesIO(content)))
    assert [record.payload for record in records] == [
        generate_text(n, 99).encode() for n in range(200)
    ]

    dictionary = zstandard.decompress(content[8 : records[0].offset])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert records[7].payload in decompressor.decompress(
        content[records[7].offset : records[8].offset]
    )
    with_uncompressed_dict = (
        content[:4]
        + len(dictionary).to_bytes(4, "little")
        + dictionary
        + content[records[0].offset :]
    )
    assert [r.payload for r in read_archive(BytesIO(with_uncompressed_dict))] == [
        r.payload for r in records
    ]


def test_reads_archive_from_another_writer():
    frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        HANDWRITTEN_WARC
    )
    first, second = read_archive(
        BytesIO(frame + bytes.fromhex("502a4d18 02000000 0000") + frame)
    )
    assert (first.fields["note"], second.payload, second.error) == (
        "folded line",
        b"hello",
        None,
    )


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"HTTP/1.1", "version"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: 5\r\nContent-Length: 5", "repeated"),
        (b"hello\r\n\r\n", b"hello", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + HANDWRITTEN_WARC, "content-length"),
        (b"warc-type: resource\r\n", b"", "no warc-type"),
        (b"2020-02-02T", b"yesterday ", "warc-date"),
        (b"Note: folded", b"no colon", "malformed"),
        (b"Note:", b"WARC-Block-Digest: sha1:AAAA\r\nNote:", "block-digest"),
        (b"hello", b"!" * 2000, "larger than allowed"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, error):
    content = zstandard.compress(
        HANDWRITTEN_WARC.replace(old, new)
    ) + zstandard.compress(HANDWRITTEN_WARC)
    invalid, valid = read_archive(BytesIO(content), max_bytes=1000)
    assert (
        error in invalid.error and invalid.payload is None and valid.payload == b"hello"
    )


def test_corruption_is_isolated_to_affected_frames():
    content = bytearray(build_archive(200))
    offsets = [record.offset for record in read_archive(BytesIO(content))]
    content[offsets[3] + 40] ^= 1
    content[offsets[9]] ^= 1
    records = list(read_archive(BytesIO(content[:-9])))
    assert [n for n, record in enumerate(records) if record.error] == [3, 9, 199]
    assert [record.offset for record in records] == offsets


@pytest.mark.parametrize(("revisit_from", "empty_refers_to"), [(0, 3), (1, None)])
def test_edge_case_pages_round_trip(
    spark_at_scale, tmp_path, revisit_from, empty_refers_to
):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long_text = generate_text(1, 300_000)
    pages = [
        (2, "http://a.example/\r\nWARC-Type: x", warc_like_text, 1),
        (1, None, warc_like_text, None),
        (None, "", warc_like_text, 1),
        *((3, "u", None, None), (4, "u", "", empty_refers_to)),
        *((5, "u", "twice", None), (5, "u", "twice", 5), (6, "u", long_text, None)),
    ]
    pages_df = spark_at_scale.createDataFrame(
        [(*page[:3], "own", "own") for page in pages], PAGE_SCHEMA
    )
    assert write_pages(
        pages_df, str(tmp_path), datetime(2025, 1, 1), revisit_from
    ) == len(pages)

    records_df = read_records(spark_at_scale, str(tmp_path), strict=True)
    assert {row.payload.decode() for row in records_df.collect()} == {
        warc_like_text,
        "",
        "twice",
        long_text,
    }
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, _, html, original_id in pages
    ]
    assert bag(resolve_revisits(records_df)) == bag(
        (
            page_id,
            len(html),
            format_sha1_digest(html)[5:],
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in payloads
    )


def test_strict_read_fails_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(build_archive(3)[:-1])
    assert read_records(spark, str(tmp_path)).filter("error IS NULL").count() == 2
    with pytest.raises(Exception, match="the file ends within it"):
        read_records(spark, str(tmp_path), strict=True).collect()


def test_empty_input(spark, tmp_path):
    assert (
        write_pages(
            spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), datetime(2025, 1, 1)
        )
        == 0
    )
    assert resolve_revisits(read_records(spark, str(tmp_path))).isEmpty()
