"""An exact self-join on the Jaccard similarity of word sets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.keys import fingerprint
from shelftrace.operators.skew import SkewedGroups, skew_aware_lookup, tiled_join
from shelftrace.sources.scratch import materialize

# Sets of up to this many words use pairs of rare words as signatures; larger sets use single words.
_MAX_WORDS_FOR_PAIRS = 24


def find_similar_pairs(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all item pairs within a block whose word sets have a Jaccard similarity of at least ``threshold``.

    ``items_df`` has ``block``, ``words`` (distinct, without spaces) and ``item``, a unique value that may be a
    struct. The result has ``a`` and ``b``, two items with a < b, and their ``similarity``.

    Identical word sets are deduplicated before comparison. Two sets are compared only if they share some of their
    rarest words, which holds for every similar pair (prefix filtering: Xiao et al. 2008, Wang et al. 2012).
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    set_id = F.unhex(fingerprint("block", F.array_join(F.sort_array("words"), " ")))
    members_df = materialize(
        items_df.filter(F.size("words") > 0).withColumn("set_id", set_id)
    )
    sets_df = materialize(
        members_df.groupBy("set_id").agg(
            F.first("block").alias("block"),
            F.first("words").alias("words"),
            F.count("*").alias("members"),
        )
    )
    similar_df = _verify_candidates(
        _generate_candidate_pairs(_sort_tokens_by_frequency(sets_df), threshold),
        sets_df,
        threshold,
    )
    identical_df = sets_df.filter(F.col("members") > 1).select(
        "set_id", "set_id", F.lit(1.0)
    )
    pairs_df = similar_df.union(identical_df)
    for side in "ab":
        side_members_df = members_df.select(
            F.col("set_id").alias(f"set_{side}"), F.col("item").alias(side)
        )
        pairs_df = tiled_join(materialize(pairs_df), side_members_df, f"set_{side}")
    unique_pairs_df = pairs_df.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    )
    return unique_pairs_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"
    )


def _sort_tokens_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Hash each set's words into ``tokens``, sorted by ascending document frequency within the block."""
    tokens_df = sets_df.select(
        "set_id", "block", F.explode("words").alias("word")
    ).select("set_id", F.xxhash64("block", "word").alias("token"))
    frequencies_df = skew_aware_lookup(
        tokens_df, tokens_df.groupBy("token").agg(F.count("*").alias("sets")), "token"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("sets", "token")))["token"]
    return materialize(
        frequencies_df.groupBy("set_id").agg(sorted_tokens.alias("tokens"))
    )


def _generate_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a signature and pass the length filter, with the smaller set first."""
    set_size = F.size("tokens")
    is_long = set_size > _MAX_WORDS_FOR_PAIRS

    def build_signatures(
        side: str, min_overlap: Fraction, use_pairs: Column
    ) -> DataFrame:
        max_unmatched = set_size - F.ceil(
            set_size * min_overlap.numerator / min_overlap.denominator
        ).cast("int")
        signatures = F.concat(
            F.when(
                use_pairs, _hash_token_pairs(F.slice("tokens", 1, max_unmatched + 2))
            ).otherwise(F.array()),
            F.when(is_long, F.slice("tokens", 1, max_unmatched + 1)).otherwise(
                F.array()
            ),
        )
        return sets_df.select(
            F.col("set_id").alias(f"set_{side}"),
            set_size.alias(f"size_{side}"),
            F.explode(signatures).alias("signature"),
        )

    smaller_df = build_signatures(
        "a", 2 * threshold / (1 + threshold), use_pairs=~is_long
    )
    larger_df = build_signatures(
        "b", threshold, use_pairs=set_size <= int(_MAX_WORDS_FOR_PAIRS / threshold)
    )
    return (
        tiled_join(smaller_df, larger_df, "signature")
        .filter(_meets_threshold(F.col("size_a"), F.col("size_b"), threshold))
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .select("set_a", "set_b")
        .distinct()
    )


def _hash_token_pairs(prefix: Column) -> Column:
    """Hash every pair of tokens in a set's short prefix."""
    return F.flatten(
        F.transform(
            prefix,
            lambda second, index: F.transform(
                F.slice(prefix, 1, index), lambda first: F.xxhash64(first, second)
            ),
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    candidates_df = materialize(candidates_df)
    skewed_groups = {
        side: SkewedGroups.find(candidates_df, [f"set_{side}"]) for side in "ab"
    }
    for side in "ab":
        words_df = sets_df.select(
            F.col("set_id").alias(f"set_{side}"), F.col("words").alias(f"words_{side}")
        )
        candidates_df = skew_aware_lookup(
            candidates_df, words_df, f"set_{side}", heavy=skewed_groups[side]
        )
    intersection_size = F.size(F.array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    similar_df = candidates_df.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    )
    return similar_df.select(
        "set_a", "set_b", (intersection_size / union_size).alias("similarity")
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
