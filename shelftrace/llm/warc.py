"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads.

Each file stores a Zstandard dictionary, trained on its first records, in a leading skippable frame.
Each record is compressed as a separate frame so that it can be read independently, while the dictionary avoids
repeating the headers and markup that all records share.
"""

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelftrace.llm import warc_format
from shelftrace.llm.documents import is_broadcastable, text_or_empty
from shelftrace.llm.task_files import TaskFolder, part_name, read_files, write_files
from shelftrace.llm.words import split_batches_by_size
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:x-unknown:url"
_DICTIONARY_SAMPLE_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages to WARC archives with ``captured_at`` as the capture time.

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated. Each file's dictionary is trained on its first
    ``training_bytes``, and the writer rolls over to a new file at ``file_bytes``.
    """

    captured_at: datetime
    min_revisit_bytes: int = 0
    level: int = 3
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 2 << 20
    file_bytes: int = 1 << 30

    def write(self, pages: DataFrame, location: Location) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

        Among rows with the same payload, the one with the largest id becomes the response and the rest revisits.
        Null ids rank lowest, ties go to the largest URL, and exact duplicates yield a single response. Null HTML is
        written as an empty payload. Invalid URI characters are percent-encoded, and a null URL round-trips as null.
        """
        write_files(
            self._captures(pages),
            location,
            self._write_files,
            "file string, n_records long, n_bytes long",
        )

    def _captures(self, pages: DataFrame) -> DataFrame:
        """Return pages with their record count (``copies``) and the ``original`` page that stores their payload."""
        payload = text_or_empty("html").cast("binary")
        hashed_pages = pages.select(
            F.struct(
                F.col("page_id").cast("long").alias("id"),
                F.col("url").cast("string").alias("url"),
            ).alias("page"),
            F.unhex(F.sha1(payload)).alias("digest"),
            payload.alias("payload"),
        )
        duplicate_digests = materialize(
            hashed_pages.where(F.length("payload") >= self.min_revisit_bytes)
            .groupBy("digest", "page")
            .count()
            .groupBy("digest")
            .agg(
                F.max(F.struct("page", "count")).alias("largest"),
                F.sum("count").alias("rows"),
            )
            .where(F.col("rows") > 1)
            .select(
                "digest",
                F.col("largest.page").alias("original"),
                F.col("largest.count").alias("copies"),
            )
        )
        if is_broadcastable(duplicate_digests, F.octet_length("original.url")):
            joined = hashed_pages.join(F.broadcast(duplicate_digests), "digest", "left")
        else:
            joined = skew_aware_lookup(
                hashed_pages, duplicate_digests, "digest", "left"
            )
        copies = F.when(F.col("page") == F.col("original"), F.col("copies")).otherwise(
            1
        )
        captures = joined.withColumns(
            {"copies": copies, "original": F.coalesce("original", "page")}
        )
        if duplicate_digests.where(F.col("copies") > 1).isEmpty():
            return captures
        # Exact duplicates of an original are indistinguishable, so keep one row to emit all of their records.
        deduplicated = captures.where(F.col("copies") > 1).dropDuplicates(["digest"])
        return captures.where(F.col("copies") == 1).unionByName(deduplicated)

    def _write_files(
        self, batches: Iterator[pa.RecordBatch], folder: TaskFolder
    ) -> Iterator[pa.RecordBatch]:
        date = self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        records = _serialize_records(batches, date, f"{folder.uri}/{part_name()}")
        for file_index in count():
            if not (training_records := _take_bytes(records, self.training_bytes)):
                return
            file_name = f"{part_name()}-{file_index:05d}.warc.zst"
            samples = [record[:_DICTIONARY_SAMPLE_BYTES] for record in training_records]
            dictionary = warc_format.train_dictionary(samples, self.dictionary_bytes)
            compressor = zstandard.ZstdCompressor(
                self.level, dictionary, write_checksum=True
            )
            with folder.create(file_name) as file:
                n_bytes = file.write(warc_format.build_dictionary_frame(dictionary))
                n_bytes += file.write(
                    compressor.compress(_build_warcinfo_record(folder, file_name, date))
                )
                for n_records, record in enumerate(chain(training_records, records), 1):
                    n_bytes += file.write(compressor.compress(record))
                    if n_bytes >= self.file_bytes and n_records >= len(
                        training_records
                    ):
                        break
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "n_records": n_records, "n_bytes": n_bytes}]
            )


def read_archives(location: Location) -> DataFrame:
    """Read one row per response or revisit record. A digest mismatch or missing record fails the read.

    ``payload_bytes`` and the base32 ``payload_digest`` describe the full payload. For a revisit, ``payload``
    is null and ``refers_to`` is the ``page_id`` of the referenced response.
    """

    def read_partition(
        batches: Iterator[pa.RecordBatch], folder: TaskFolder
    ) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows, n_bytes, n_records = [], 0, 0
            with folder.open(entry["file"]) as file:
                for fields, block in warc_format.read_records(file):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_row(fields, block) | {"file": entry["file"]})
                        n_bytes, n_records = n_bytes + len(block), n_records + 1
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, n_bytes = [], 0
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} has {n_records} of its {entry['n_records']} records"
                )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return read_files(
        location, read_partition, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every record, resolving revisits to their response payloads."""
    is_response = F.col("record_type") == "response"
    payloads = (
        records.where(is_response)
        .select("payload_digest", "payload")
        .dropDuplicates(["payload_digest"])
    )
    revisits = skew_aware_lookup(
        records.where(~is_response).drop("payload"), payloads, "payload_digest", "left"
    )
    pages = records.where(is_response).unionByName(revisits)
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def _serialize_records(
    batches: Iterator[pa.RecordBatch], date: str, task_uri: str
) -> Iterator[bytes]:
    captures = chain.from_iterable(
        batch.to_pylist() for batch in split_batches_by_size(batches, column="payload")
    )
    for capture_index, capture in enumerate(captures):
        page = capture["page"]
        original = capture["original"]
        digest = warc_format.format_sha1_digest(capture["digest"])
        http_header = warc_format.build_http_header(len(capture["payload"]))
        response_id = _record_id(f"{date} {original['id']} {original['url']} {digest}")
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": response_id,
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri(page["url"]),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["id"],
        }
        if page == original:
            yield warc_format.serialize_record(fields, http_header + capture["payload"])
        for copy_index in range(page == original, capture["copies"]):
            revisit_fields = {
                "WARC-Type": "revisit",
                "WARC-Record-ID": _record_id(
                    f"{task_uri} {capture_index} {copy_index}"
                ),
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": response_id,
                "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": original["id"],
            }
            yield warc_format.serialize_record(fields | revisit_fields, http_header)


def _build_warcinfo_record(folder: TaskFolder, file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{folder.uri}/{file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.serialize_record(
        fields, b"software: shelftrace\r\nformat: WARC File Format 1.1\r\n"
    )


def _row(fields: dict[str, str], block: bytes) -> dict:
    http_fields, payload = warc_format.parse_http_response(block)
    is_response = fields["warc-type"] == "response"
    digest = fields["warc-payload-digest"]
    if (
        is_response
        and warc_format.format_sha1_digest(hashlib.sha1(payload).digest()) != digest
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not have its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if fields["warc-target-uri"] == _UNKNOWN_URL
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["content-length"])
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _take_bytes(records: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    buffered = []
    for record in records:
        buffered.append(record)
        remaining_bytes -= len(record)
        if remaining_bytes <= 0:
            break
    return buffered


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _target_uri(url: str | None) -> str:
    return _UNKNOWN_URL if url is None else quote(url, safe=string.punctuation)
