"""Round-trip and corruption detection tests for the range coder and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from shelftrace.llm import range_coder
from shelftrace.llm.queries import range_coded_tokens
from shelftrace.llm.task_files import TaskFolder, manifest
from shelftrace.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from shelftrace.llm.tokenizing import ID_TYPE, Tokens
from shelftrace.sources.locations import Location
from tests.llm.corpora import (
    make_documents_df,
    encode_with_reference_tokenizer,
    generate_text,
    sort_rows,
)


def bits_per_id(ids: np.ndarray, alphabet_size: int) -> float:
    encoded = range_coder.encode(ids.astype(ID_TYPE), alphabet_size)
    assert np.array_equal(range_coder.decode(encoded, len(ids), alphabet_size), ids)
    return 8 * len(encoded) / len(ids)


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 20_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, range_coder.MAX_ALPHABET])
def test_range_coder_round_trips_ids(count, alphabet):
    bits_per_id(np.random.default_rng(count).integers(alphabet, size=count), alphabet)
    bits_per_id(np.full(count, alphabet - 1), alphabet)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(16, size=200_000), 4096) < 4.5
    assert bits_per_id(np.tile(rng.permutation(1000), 200), 4096) < 1
    # Each of 64 ids has many successors here, but most pairs of ids have only one.
    assert bits_per_id(np.tile(rng.integers(64, size=1001), 200), 4096) < 2.5


def test_checksum_detects_bit_flip_at_any_block_offset():
    block = pack_block(
        pa.array([3, None]), Tokens(np.arange(9, dtype=ID_TYPE), np.array([0, 4, 9]))
    )
    assert unpack_block(block)[0].to_pylist() == [3, None]
    for offset in range(len(block)):
        # Simulate corruption by flipping one bit.
        with pytest.raises(ValueError, match="checksum"):
            unpack_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )


def test_task_retry_overwrites_previous_attempt(tmp_path):
    folder = TaskFolder(tmp_path.as_uri())
    with pytest.raises(ConnectionError), folder.create("part") as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "part").exists()
    for content in (b"first attempt", b"second"):
        with folder.create("part") as file:
            file.write(content)
    assert (tmp_path / "part").read_bytes() == b"second"


def test_blocks_are_ordered_across_files_and_decode_independently(
    spark, tmp_path, word_tokenizer, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "token [files] 100%"
    docs_df = make_documents_df(
        spark, [(n, generate_text(40, n)) for n in range(60, 0, -1)]
    )
    location = Location(spark, str(output_dir))
    write_token_files(
        docs_df, location, word_tokenizer, end_id=1, block_text_bytes=1500
    )
    blocks = sorted(manifest(location).collect())
    assert len(blocks) > len({block.file for block in blocks}) > 1
    contents = [
        (output_dir / block.file).read_bytes()[block.position :][: block.n_bytes]
        for block in blocks
    ]
    assert [
        doc_id
        for content in contents
        for doc_id in unpack_block(content)[0].to_pylist()
    ] == list(range(1, 61))
    rows = read_token_files(location).orderBy("doc_id").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, location, word_tokenizer, end_id=1)


def test_range_coded_tokens_match_reference_tokenizer(
    spark, corpus, documents, word_tokenizer
):
    encoded = encode_with_reference_tokenizer(
        word_tokenizer, [text or "" for _, text in documents]
    )
    encoded_with_eos = [np.array([*ids, 1], ID_TYPE) for ids in encoded]
    expected = [
        (doc_id, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids in zip(documents, encoded_with_eos)
    ]
    rows = sorted(
        range_coded_tokens(spark, corpus).collect(), key=lambda row: row.start
    )
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == sort_rows(expected)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    assert rows == sorted(rows, key=lambda row: (row.doc_id is not None, row.doc_id))
