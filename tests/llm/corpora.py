"""Builders for small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

Document = tuple[int | None, str | None]

CLASHING_COLUMNS = [
    "row",
    "identity",
    "variant",
    "blob",
    "spans",
    "rest",
    "words",
    "node",
    "count",
    "score",
    "failed_bits",
    "new_text",
    "a.b c",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with n_edits randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_with_reference_tokenizer(path: str, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def make_edge_case_documents() -> list[Document]:
    """Build documents with null, empty, blank or very long text, unusual characters, and null, extreme or duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, generate_text(120, 5)),
        (5, generate_text(120, 5)),
        (6, generate_text(80, 6)),
        (6, generate_text(90, 7)),
        (None, generate_text(70, 8)),
        (None, generate_text(120, 5)),
        (None, None),
        (7, generate_text(30_000, 9)),
        (8, "x" * 20_000),
        (
            9,
            "nul\x00 nbsp  x y\u0085 \x1c 😀😀 é é ΟΔΟΣ. İ, 中文 文本　 <|endoftext|> it's\r\n\r\n  end ",
        ),
        (10, "again and " * 200),
        (11, "same line\n\n \nsame line\nsame line\r\n" + generate_text(60, 11)),
        (-(2**63), generate_text(64, 12)),
        (
            2**63 - 1,
            f"{generate_text(10, 13)}\n{generate_text(64, 12)}\t{generate_text(10, 14)}",
        ),
    ]


def make_documents_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns named like the operators' internal columns."""
    ids, texts = ([document[i] for document in documents] for i in (0, 1))
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    metadata_columns = [
        F.lit(None).cast("string").alias("lang"),
        F.length("text").cast("long").alias("n_chars"),
    ]
    return df.repartition(3).select("*", *metadata_columns, *extra_columns)


def sort_rows(rows) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
