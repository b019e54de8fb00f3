"""Shared helpers for reading documents, building document keys and joining operator results back to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import new_folder

NON_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NON_SPACE}+"

MAX_BROADCAST_BYTES = 32 << 20
# Estimated size of a row with a few fixed-width columns in a broadcast hash table.
_ROW_BYTES = 160


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def variant() -> Column:
    """Return a content hash that distinguishes different texts with the same ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("variant")


def identity() -> Column:
    """Build a null-safe join key that matches rows with the same ``doc_id`` and text."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), variant()).alias(
        "identity"
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct, updating its text and ``n_chars`` (if present) where ``text`` is not null."""
    row_schema = packed_df.schema["row"].dataType
    updated_row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        new_length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(new_length, "row.n_chars")
        )
    return (
        packed_df.select("row", text.alias("new_text"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return an unused location in the cluster's shared scratch directory."""
    return Location(spark, new_folder(spark, purpose))


def is_broadcastable(table: DataFrame, variable_bytes: Column | None = None) -> bool:
    """Check whether a materialized table fits the broadcast limit, from its row count and variable-width bytes."""
    row_bytes = (
        F.lit(_ROW_BYTES)
        if variable_bytes is None
        else _ROW_BYTES + F.coalesce(variable_bytes, F.lit(0))
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    table: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise fall back to a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table, variable_bytes) else table
