"""Data directory and tokenizer fixtures for the corpus operator tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelftrace.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelftrace.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_documents_df, make_edge_case_documents


def _write_corpus(spark, folder: Path, documents: list) -> str:
    table = make_documents_df(spark, documents).toArrow()
    toxic_labels = pa.array(
        [[0, 1, None][i % 3] for i in range(len(table))], pa.int32()
    )
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": table["doc_id"], "toxic": toxic_labels}),
        folder / "labels.parquet",
    )
    pages = table.rename_columns({"doc_id": "page_id", "text": "html", "lang": "url"})
    pq.write_table(pages, folder / "pages.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def blank_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(
        spark,
        tmp_path_factory.mktemp("blank-corpus"),
        [(1, None), (2, ""), (3, ""), (None, None)],
    )


@pytest.fixture(params=["sample_dir", "odd_corpus", "blank_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case, blank-text and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(corpus) -> list:
    """Return the (doc_id, text) pairs of the current corpus."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)
