"""Read and write a tokenized corpus as range-coded files, sorted by ascending ``doc_id``.

A ``.tokens`` file is a sequence of blocks of whole documents. Each block is encoded and checksummed independently,
so blocks can be read in parallel and corruption is confined to one block. All numbers are little-endian:

    magic "TKR1" | document count u32 | alphabet size u32 | CRC-32 of the token ids u32 | payload length u64
    per document: doc_id i64 | doc_id is null u8 | token count u32
    encoded payload, see ``range_coder``
    CRC-32 of all preceding bytes in the block u32

The manifest has one row per block.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.llm import range_coder
from shelftrace.llm.documents import select_texts, variant
from shelftrace.llm.task_files import (
    TaskFolder,
    manifest,
    part_name,
    read_files,
    write_files,
)
from shelftrace.llm.tokenizing import SLICE_BYTES, Tokens, library_encoder
from shelftrace.llm.words import split_batches_by_size, counts_to_offsets
from shelftrace.sources.locations import Location

_MAGIC = b"TKR1"
_HEADER = struct.Struct("<4sIIIQ")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("ids", "<u4")])
_MANIFEST_SCHEMA = (
    "file string, position long, n_bytes long, tokens_before long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    location: Location,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each document, append ``end_id`` and write the token ids to a new directory.

    Empty or null text produces only ``end_id``. Null doc ids sort first. Rows that share a ``doc_id`` are all
    written, ordered by text hash. The sort is the only shuffle.
    """

    def write_partition(
        batches: Iterator[pa.RecordBatch], folder: TaskFolder
    ) -> Iterator[pa.RecordBatch]:
        slices = split_batches_by_size(batches, block_text_bytes)
        if (first_batch := next(slices, None)) is None:
            return
        file_name = f"{part_name()}.tokens"
        entries = []
        token_offset = 0
        with folder.create(file_name) as file:
            for batch in chain([first_batch], slices):
                tokens = library_encoder(tokenizer_path)(batch["text"]).ended_by(end_id)
                block = pack_block(batch["doc_id"], tokens)
                block_location = {
                    "file": file_name,
                    "position": file.tell(),
                    "n_bytes": len(block),
                }
                entries.append(
                    block_location
                    | {"tokens_before": token_offset, "n_tokens": len(tokens.ids)}
                )
                token_offset += len(tokens.ids)
                file.write(block)
        yield pa.RecordBatch.from_pylist(entries)

    # The partition id is the last range key so that heavily duplicated rows can be split across partitions.
    partitioned = select_texts(docs).repartitionByRange(
        "doc_id", variant(), F.spark_partition_id()
    )
    write_files(
        partitioned.sortWithinPartitions("doc_id", variant()),
        location,
        write_partition,
        _MANIFEST_SCHEMA,
    )


def read_token_files(location: Location) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``.

    A corrupt block fails the read. The driver collects only one token count per file, i.e. per write task.
    """
    totals = sorted(
        manifest(location)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .collect()
    )
    file_starts = dict(
        zip(
            (row.file for row in totals),
            accumulate((row.n_tokens for row in totals), initial=0),
        )
    )

    def read_partition(
        batches: Iterator[pa.RecordBatch], folder: TaskFolder
    ) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with folder.open(entry["file"]) as file:
                block = file.read_at(entry["n_bytes"], entry["position"])
            try:
                doc_ids, tokens = unpack_block(block)
            except ValueError as error:
                raise ValueError(
                    f"{entry['file']} at byte {entry['position']}: {error}"
                ) from error
            starts = (
                file_starts[entry["file"]]
                + entry["tokens_before"]
                + tokens.offsets[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": tokens.counts,
                    "ids": tokens.column(),
                }
            )

    return read_files(
        location, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_block(doc_ids: pa.Array, tokens: Tokens) -> bytes:
    """Serialize documents into a block. They must contain at least one token in total."""
    alphabet_size = int(tokens.ids.max()) + 1
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        tokens.counts,
    ]
    payload = range_coder.encode(tokens.ids, alphabet_size)
    header = _HEADER.pack(
        _MAGIC, len(doc_ids), alphabet_size, zlib.crc32(tokens.ids), len(payload)
    )
    content = (
        header + np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes() + payload
    )
    return content + _CHECKSUM.pack(zlib.crc32(content))


def unpack_block(block: bytes) -> tuple[pa.Array, Tokens]:
    """Deserialize a block, verifying the block checksum before decoding and the token id checksum after."""
    content = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not content.startswith(_MAGIC) or checksum != _CHECKSUM.pack(
        zlib.crc32(content)
    ):
        raise ValueError("the block fails its checksum")
    _, n_documents, alphabet_size, ids_checksum, _ = _HEADER.unpack_from(content)
    documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    offsets = counts_to_offsets(documents["ids"].astype(np.int64))
    ids = range_coder.decode(
        content[_HEADER.size + documents.nbytes :], int(offsets[-1]), alphabet_size
    )
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError("the decoded ids fail their checksum")
    return pa.array(
        documents["doc_id"].copy(), mask=documents["is_null"].copy()
    ), Tokens(ids, offsets)
