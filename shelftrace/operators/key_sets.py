"""Filter rows by key from a table that is too wide to shuffle for a join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.operators.skew import MAX_BROADCAST_KEYS
from shelftrace.sources.scratch import materialize

_WORDS = 2**20
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter stored as a DataFrame of at most 2**20 64-bit words, so it can always be broadcast.

    There are no false negatives. The false positive rate grows with the number of keys.
    """

    key: list[str]
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyBloomFilter:
        """Build a filter from ``keys_df``. DataFrames to be filtered must have the same key columns and types."""
        word_index, bitmask = _place(keys_df.columns)
        return cls(
            keys_df.columns,
            materialize(
                keys_df.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(bitmask).alias("_bits")
                )
            ),
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return self._sifted(df, passing=True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._sifted(df, passing=False)

    def _sifted(self, df: DataFrame, passing: bool) -> DataFrame:
        word_index, bitmask = _place(self.key)
        joined_df = df.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        return joined_df.filter(
            F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask) == passing
        ).drop("_word", "_bits")


def _place(key: list[str]) -> tuple[Column, Column]:
    """Return the word index and bitmask for a row's key, derived from the low and high bits of a single hash."""
    key_hash = F.xxhash64(*key)
    bit_offsets = (
        F.shiftrightunsigned(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmasks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return F.pmod(key_hash, _WORDS), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), bitmasks
    )


@dataclass(frozen=True)
class KeySet:
    """Join keys with a known upper bound on their count.

    Small sets are broadcast directly. Larger sets broadcast a Bloom filter, so only candidate rows are shuffled.
    """

    keys: DataFrame
    sieve: KeyBloomFilter | None = None

    @classmethod
    def of(cls, keys_df: DataFrame, at_most: int) -> KeySet:
        """Build a key set from ``keys_df``, which may contain duplicates."""
        return (
            cls(F.broadcast(keys_df))
            if at_most <= MAX_BROADCAST_KEYS
            else cls(keys_df, KeyBloomFilter.of(keys_df))
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set."""
        return (self.sieve.candidates(df) if self.sieve else df).join(
            self.keys, self.keys.columns, "left_semi"
        )

    def remaining(self, df: DataFrame, group: Column | None = None) -> DataFrame:
        """Return rows whose key is not in the set. Rows that needed a shuffle are rebalanced by ``group``, if given."""
        if not self.sieve:
            return df.join(self.keys, self.keys.columns, "left_anti")
        false_positives_df = self.sieve.candidates(df).join(
            self.keys, self.keys.columns, "left_anti"
        )
        if group is not None:
            false_positives_df = (
                false_positives_df.withColumn("_group", group)
                .hint("rebalance", "_group")
                .drop("_group")
            )
        return false_positives_df.unionByName(self.sieve.others(df))
