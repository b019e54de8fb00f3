"""Test that Order MinHash fingerprints match their definition and that edits and reordering reduce similarity."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelftrace.llm.order_minhash import (
    OrderMinHash,
    as_hex,
    count_below,
    fingerprint_similarity,
)
from tests.comparison import get_final_plan
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def estimate_similarities(
    spark, pairs: list[tuple[str, str]], minhash: OrderMinHash = OrderMinHash(slots=256)
) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def collision_probability(left: list[str], right: list[str]) -> float:
    """Return the fraction of all pairs of (word, occurrence index) keys that appear in both texts in the same order."""

    def index_positions(words: list[str]) -> dict:
        return {(word, words[:i].count(word)): i for i, word in enumerate(words)}

    left_pos = index_positions(left)
    right_pos = index_positions(right)
    n_concordant = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b])
        for a, b in combinations(left_pos.keys() & right_pos.keys(), 2)
    )
    return n_concordant / len(list(combinations(left_pos | right_pos, 2)))


@pytest.mark.parametrize(
    "one, other",
    [("aaaabbbb", "bbbbaaaa"), ("abcabcab", "abcab"), ("abcdefgh", "abcfedxy")],
)
def test_slot_collision_rate_matches_theoretical_probability(spark, one, other):
    pairs = [
        tuple(" ".join(f"{letter}{n}" for letter in text) for text in (one, other))
        for n in range(600)
    ]
    similarities = estimate_similarities(
        spark, pairs, OrderMinHash(slots=16, kmer_size=1)
    )
    assert sum(similarities) / len(similarities) == pytest.approx(
        collision_probability(list(one), list(other)), abs=0.03
    )


def test_similarity_decreases_with_edits_and_reordering(spark):
    text = generate_text(600, 1)
    variants = [
        text,
        replace_random_words(text, 6, 1),
        replace_random_words(text, 60, 1),
        replace_random_words(text, 180, 1),
        generate_text(600, 2),
    ]
    similarities = estimate_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)
    swapped = " ".join(text.split()[300:] + text.split()[:300])
    assert 0.35 < estimate_similarities(spark, [(text, swapped)])[0] < 0.65


def test_edge_case_fingerprints_match_iff_words_match(spark):
    fingerprints_df = (
        OrderMinHash()
        .fingerprints(make_documents_df(spark, make_edge_case_documents()))
        .select(as_hex(F.col("fingerprint")))
    )
    fingerprint_counts = Counter(row[0] for row in fingerprints_df.collect())
    assert {len(fingerprint) for fingerprint in fingerprint_counts} == {8 * 64}
    assert sorted(fingerprint_counts.values()) == sorted(
        Counter(
            tuple(split_words(text)) for _, text in make_edge_case_documents()
        ).values()
    )
    assert (
        "Python" not in get_final_plan(fingerprints_df)
        and OrderMinHash().fingerprints(make_documents_df(spark, [])).isEmpty()
    )


def test_binary_search_counts_smaller_elements(spark):
    cases = [
        ([n // 2 for n in range(size)], value)
        for size in range(18)
        for value in range(-1, 10)
    ]
    df = spark.createDataFrame(cases, "ordered array<int>, value int")
    actual = [
        row[0]
        for row in df.select(count_below(F.col("ordered"), F.col("value"))).collect()
    ]
    assert actual == [
        sum(element < value for element in sorted_values)
        for sorted_values, value in cases
    ]
