"""Skew detection and joins that distribute skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.sources.scratch import materialize

# A group with fewer rows than this setting is never treated as skewed.
MIN_HEAVY_ROWS = "spark.shelftrace.minHeavyRows"
_DEFAULT_MIN_HEAVY_ROWS = 20_000
_SAMPLES_PER_HEAVY_GROUP = 100
# Each row holds a few fixed-width columns or a file name, so a broadcast stays within tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_skew_divisor(spark: SparkSession) -> int:
    """Return N such that a group is skewed if it holds more than 1/N of its table's rows."""
    return 2 * get_shuffle_partitions(spark)


@dataclass(frozen=True)
class SkewedGroups:
    """The groups with more than ``row_limit`` rows. There are at most ``get_skew_divisor(spark)`` of them."""

    identity: Column
    values: tuple
    row_limit: float
    # Estimated row count across all groups; 0 if the input is too small to contain a skewed group.
    total_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    @classmethod
    def find(cls, df: DataFrame, key_cols: Sequence[str]) -> SkewedGroups:
        """Detect skewed groups by estimating group sizes from a sample of the key columns.

        The estimate only selects an execution strategy, so sampling error affects performance but not correctness.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_HEAVY_ROWS, str(_DEFAULT_MIN_HEAVY_ROWS)))
        sample_fraction = min(1.0, _SAMPLES_PER_HEAVY_GROUP / min_rows)
        skew_divisor = get_skew_divisor(spark)
        group_key = F.col(key_cols[0]) if len(key_cols) == 1 else F.xxhash64(*key_cols)
        largest_groups = (
            df.select(group_key.alias("value"))
            .sample(fraction=sample_fraction, seed=1)
            .rollup("value")
            .agg(
                (F.count("*") / sample_fraction).alias("size"),
                F.grouping_id().alias("is_total"),
            )
            .filter(F.col("size") > min_rows)
            .orderBy(F.desc("is_total"), F.desc("size"))
            .limit(skew_divisor + 1)
            .collect()
        )
        total_rows = largest_groups[0].size if largest_groups else 0
        row_limit = max(min_rows, total_rows / skew_divisor)
        return cls(
            group_key,
            tuple(
                group.value for group in largest_groups[1:] if group.size > row_limit
            ),
            row_limit,
            total_rows,
        )

    @property
    def is_heavy(self) -> Column:
        """True for rows in skewed groups. With a single key column, this predicate is pushed down to the Parquet scan."""
        is_skewed_key = self.identity.isin(
            [value for value in self.values if value is not None]
        )
        return (
            is_skewed_key | self.identity.isNull()
            if None in self.values
            else is_skewed_key
        )

    @property
    def is_light(self) -> Column:
        """True for rows that are not in a skewed group."""
        return ~self.is_heavy.eqNullSafe(True)


def skew_aware_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    heavy: SkewedGroups | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has one row per key.

    Lookup rows for skewed keys are broadcast, so the matching rows of ``df`` are not shuffled.
    ``how`` must be an inner or left join type. Pass ``heavy`` if the skewed groups are known or cheaper to
    detect upstream.
    """
    heavy = SkewedGroups.find(df, [key]) if heavy is None else heavy
    if not heavy:
        return df.join(table, key, how)
    broadcast_joined_df = df.filter(heavy.is_heavy).join(
        F.broadcast(table.filter(heavy.is_heavy)), key, how
    )
    return (
        df.filter(heavy.is_light).join(table, key, how).unionByName(broadcast_joined_df)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 500
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys to distribute their matches across tasks.

    Each key with more than ``tile_rows`` rows on either side is split into tiles of about that size. Both sides
    are read twice.
    """
    keys_df = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    skewed_keys_df = materialize(
        keys_df.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_left_tiles"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_right_tiles"),
        )
        .filter(F.col("_left_tiles") * F.col("_right_tiles") > 1)
    )
    skewed_keys_df = broadcast_if_small(skewed_keys_df, at_most=skewed_keys_df.count())
    join_keys = [key, "_left", "_right"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.coalesce(f"{side}_tiles", F.lit(1)) for side in (salt_col, other_salt_col)
        )
        salted_df = df.join(skewed_keys_df, key, "left").select(
            *df.columns,
            (F.pmod(F.xxhash64(*df.columns), num_tiles) + 1).alias(salt_col),
            F.explode(F.sequence(F.lit(1), num_other_tiles)).alias(other_salt_col),
        )
        # Set the partition count explicitly: Spark would size tasks by input, a poor predictor of join output size.
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )


def broadcast_if_small(keys_df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to narrow key rows if ``at_most`` is within the limit; otherwise the join shuffles."""
    return F.broadcast(keys_df) if at_most <= MAX_BROADCAST_KEYS else keys_df


def deduplicate_for_join(df: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by key for use as the right side of a join whose left side may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from the join's own shuffle,
    so the output must not keep the partitioning used for deduplication.
    """
    return df.dropDuplicates(key).hint("rebalance")
