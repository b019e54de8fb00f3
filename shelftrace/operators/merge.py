"""Key-based merges into stored tables. Keys are never null, and a row's key determines its partition.

A typical batch has many rows for new daily partitions and a few for existing ones. Existing partitions are large,
so the batch keys are counted and broadcast to avoid shuffling them. If there are too many keys, a Bloom filter
is broadcast instead, and only the existing rows that pass it go through a shuffle join.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.key_sets import KeySet
from shelftrace.operators.picks import get_last_per_group
from shelftrace.schemas import build_schema
from shelftrace.sources.scratch import staging_area
from shelftrace.sources.tables import Table


def upsert(
    table: Table,
    batch_df: DataFrame,
    key_cols: list[str],
    newest_by: Sequence[Column | str] = (),
) -> None:
    """Upsert a batch, replacing all existing rows that have a matching key.

    With ``newest_by``, each matched key keeps the single row that is greatest in those columns, and ties go to the
    batch. Only partitions with a matching key are rewritten; the rest of the batch is appended. The operation is
    idempotent.
    """
    table.recover()
    with staging_area(table.spark) as stage:
        batch_df = stage(batch_df.to(table.schema))
        if table.partitioning is None:
            batch_keys = KeySet.of(batch_df.select(*key_cols), at_most=batch_df.count())
            if batch_keys.matching(table.read()).isEmpty():
                table.append(batch_df)
            else:
                unchanged_df, upserted_df = _merge(
                    table, table.read(), batch_df, batch_keys, newest_by
                )
                table.replace(unchanged_df.unionByName(upserted_df))
            return
        batch_keys, matched_df = _find_key_overlap(
            table, batch_df, key_cols, table.partitions_of(batch_df)
        )
        matched_partitions = list(table.partitions_of(matched_df))
        in_matched_partition = table.partitioning.value().isin(matched_partitions)
        if matched_partitions:
            unchanged_df, upserted_df = _merge(
                table,
                table.read(matched_partitions),
                batch_df.filter(in_matched_partition),
                batch_keys,
                newest_by,
            )
            table.replace(
                unchanged_df.unionByName(_rebalance_by_partition(table, upserted_df)),
                grouped=True,
            )
        table.add(batch_df.filter(~in_matched_partition))


def insert_missing(
    table: Table, batch_df: DataFrame, key_cols: list[str]
) -> list[date]:
    """Insert one row for each batch key missing from a partitioned table, and return the batch's partitions.

    No existing files are rewritten.
    """
    deduplicated_df = batch_df.dropDuplicates(key_cols)
    partition_counts = table.partitions_of(batch_df)
    _, matched_df = _find_key_overlap(
        table, deduplicated_df, key_cols, partition_counts
    )
    table.add(deduplicated_df.join(matched_df, key_cols, "left_anti"))
    return list(partition_counts)


def replace_rows(
    table: Table, old_df: DataFrame, new_df: DataFrame, key_cols: list[str]
) -> None:
    """Replace the rows in ``old_df`` with ``new_df`` in a partitioned table with one row per key.

    Unlike the other merges, this may move a key to another partition. Only partitions where the old and new rows
    differ are rewritten, and their unchanged rows pass through without a shuffle.
    """
    with staging_area(table.spark) as stage:
        signed_dfs = [
            df.to(table.schema).withColumn("_sign", F.lit(sign))
            for df, sign in ((old_df, -1), (new_df, 1))
        ]
        net_counts_df = (
            signed_dfs[0]
            .union(signed_dfs[1])
            .groupBy(*table.schema.names)
            .agg(F.sum("_sign").alias("_sign"))
        )
        changes_df = stage(net_counts_df.filter(F.col("_sign") != 0))
        if partition_counts := table.partitions_of(changes_df):
            deleted_keys = KeySet.of(
                changes_df.filter(F.col("_sign") < 0).select(*key_cols),
                at_most=sum(partition_counts.values()),
            )
            inserted_df = _rebalance_by_partition(
                table, changes_df.filter(F.col("_sign") > 0).drop("_sign")
            )
            unchanged_df = deleted_keys.remaining(
                table.read(partition_counts), table.partitioning.value()
            )
            table.replace(
                unchanged_df.unionByName(inserted_df),
                clear=partition_counts,
                grouped=True,
            )


def find_matching_rows(
    table: Table, batch_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the rows of a partitioned table whose key appears in the batch."""
    return _find_key_overlap(table, batch_df, key_cols, table.partitions_of(batch_df))[
        1
    ]


def _rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_day", table.partitioning.value())
        .hint("rebalance", "_day")
        .drop("_day")
    )


def _find_key_overlap(
    table: Table,
    batch_df: DataFrame,
    key_cols: list[str],
    partition_counts: Mapping[date, int],
) -> tuple[KeySet, DataFrame]:
    """Return the batch keys that fall in existing partitions and the existing rows that match them."""
    common_partitions = partition_counts.keys() & table.partitions()
    key_schema = build_schema(*(table.schema[name] for name in key_cols))
    keys_df = batch_df.filter(table.partitioning.value().isin(common_partitions)).to(
        key_schema
    )
    batch_keys = KeySet.of(
        keys_df, at_most=sum(partition_counts[day] for day in common_partitions)
    )
    return batch_keys, batch_keys.matching(table.read(common_partitions))


def _merge(
    table: Table,
    existing_df: DataFrame,
    batch_df: DataFrame,
    batch_keys: KeySet,
    newest_by: Sequence[Column | str],
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows not matched by the batch and the merged rows for the batch keys."""
    if newest_by:
        matched_df = batch_keys.matching(existing_df).withColumn(
            "_is_new", F.lit(False)
        )
        candidates_df = matched_df.unionByName(
            batch_df.withColumn("_is_new", F.lit(True))
        )
        batch_df = get_last_per_group(
            candidates_df, batch_keys.keys.columns, *newest_by, "_is_new"
        ).drop("_is_new")
    return (
        batch_keys.remaining(
            existing_df, table.partitioning and table.partitioning.value()
        ),
        batch_df,
    )
