"""Tests that WARC archives store every page, deduplicate payloads and use independently readable frames."""

import base64
import hashlib
import struct
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from shelftrace.llm import documents as document_helpers
from shelftrace.llm.queries import archived_pages
from shelftrace.llm.warc import WarcWriter, read_archives, restore_pages
from shelftrace.sources.locations import Location
from tests.llm.corpora import generate_text, sort_rows

CAPTURED_AT = datetime(2026, 5, 1, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archives(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "archives"))


def split_zstd_frames(
    content: bytes,
) -> tuple[zstandard.ZstdCompressionDict, list[bytes]]:
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    remaining = content[8 + dict_size :]
    frames = []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        decompressor.decompress(remaining)
        frames.append(remaining[: len(remaining) - len(decompressor.unused_data)])
        remaining = decompressor.unused_data
    return dictionary, frames


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 25])
def test_pages_round_trip(
    spark, archives, monkeypatch, small_groups_are_heavy, broadcast_bytes
):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = [
        (n, f"http://example.org/{n}", "<p>the same</p>") for n in (*range(30), 29, 29)
    ]
    pages += [
        (40, None, "é\r\n\r\nWARC/1.1\r\n\x00"),
        (None, "", "tiny"),
        (41, "x", "tiny"),
    ]
    pages += [(42, "x", generate_text(50_000, 1))]
    WarcWriter(CAPTURED_AT, min_revisit_bytes=5).write(
        spark.createDataFrame(pages, PAGES_SCHEMA), archives
    )
    records_df = read_archives(archives)
    assert sort_rows(restore_pages(records_df)) == sort_rows(pages)
    type_counts_df = records_df.groupBy("record_type", "refers_to").count()
    assert sort_rows(type_counts_df) == [("response", None, 5), ("revisit", 29, 31)]


def test_url_cannot_inject_header(spark, archives):
    WarcWriter(CAPTURED_AT).write(
        spark.createDataFrame([(1, "a\r\nPage-ID: 2", None)], PAGES_SCHEMA), archives
    )
    assert read_archives(archives).first()[:5] == (
        1,
        "a%0D%0APage-ID:%202",
        "response",
        None,
        0,
    )


def test_each_record_is_a_dictionary_compressed_frame(spark, archives, tmp_path):
    pages = [
        (
            n,
            f"http://example.org/{n}",
            f"<nav>{generate_text(200, 0)}</nav>{generate_text(20, n + 1)}",
        )
        for n in range(400)
    ]
    writer = WarcWriter(CAPTURED_AT, training_bytes=100_000, file_bytes=50_000)
    writer.write(spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), archives)
    files = sorted((tmp_path / "archives").glob("*.warc.zst"))
    assert len(files) > 1 and read_archives(archives).count() == 400
    dictionary, frames = split_zstd_frames(files[0].read_bytes())
    record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frames[-1])
    assert dictionary.dict_id() and record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    assert record.count(b"WARC/1.1") == 1 and 2 * len(frames[-1]) < len(
        zstandard.compress(record)
    )

    # Simulate a truncated archive by removing the last record.
    files[0].write_bytes(files[0].read_bytes()[: -len(frames[-1])])
    with pytest.raises(PythonException, match="of its"):
        read_archives(archives).collect()


def test_archived_pages_returns_metadata_for_every_page(spark, corpus):
    ids_by_payload, expected = defaultdict(list), []
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        ids_by_payload[(page["html"] or "").encode()].append(page["page_id"])
    for payload, ids in ids_by_payload.items():
        *duplicate_ids, canonical_id = sorted(
            ids, key=lambda page_id: (page_id is not None, page_id)
        )
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        expected += [(canonical_id, *size_and_digest, "response", None)]
        expected += [
            (duplicate_id, *size_and_digest, "revisit", canonical_id)
            for duplicate_id in duplicate_ids
        ]
    assert sort_rows(archived_pages(spark, corpus)) == sort_rows(expected)
