"""Test that MinHash signatures are unbiased and near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelftrace.llm import documents as document_helpers
from shelftrace.llm.bag_minhash import ShingleBags
from shelftrace.llm.near_duplicates import NearDuplicateDetector
from shelftrace.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
    split_words,
)


def count_shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def cluster_by_brute_force(documents: list) -> list[tuple]:
    bags = [count_shingles(text) for _, text in documents]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    labels = list(range(len(bags)))
    for left, right in {
        pair
        for doc_indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_indices, 2)
    }:
        if 9 * (bags[left] & bags[right]).total() >= 4 * (
            bags[left].total() + bags[right].total()
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    clusters = defaultdict(list)
    for label, (doc_id, _) in zip(labels, documents):
        clusters[label].append(doc_id)
    return sort_rows(
        (member_id, min(set(ids) - {None}, default=None), len(ids))
        for ids in clusters.values()
        for member_id in ids
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [10]),
        ([3, 20], [30, 7]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1000, 5, 0], [777, 6, 40]),
    ],
)
def test_slot_collision_rate_matches_weighted_jaccard_similarity(one, other):
    texts = [
        " ".join(f"w{trial}-{word} " * count for word, count in enumerate(counts))
        for trial in range(200)
        for counts in (one, other)
    ]
    signatures = ShingleBags.of(pa.array(texts), 1).signatures(128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    expected_std = (jaccard * (1 - jaccard) / 128) ** 0.5
    assert estimates.mean() == pytest.approx(jaccard, abs=4 * expected_std / 200**0.5)
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        ["", "a", "b b b b b b b b b", *(generate_text(30 * n, n) for n in range(30))]
    )
    unbatched_signatures = [
        ShingleBags.of(texts[i : i + 1], 5).signatures(64)[0] for i in range(len(texts))
    ]
    assert np.array_equal(ShingleBags.of(texts, 5).signatures(64), unbatched_signatures)


def test_overlaps_match_multiset_intersection_sizes():
    texts = [" ".join(random.Random(n).choices("ab", k=3 * n)) for n in range(30)]
    expected = [
        [(count_shingles(left) & count_shingles(right)).total() for right in texts]
        for left in texts
    ]
    assert ShingleBags.of(pa.array(texts), 5).overlaps().tolist() == expected


def test_threshold_is_inclusive_and_repeated_shingles_are_counted(spark):
    words = generate_text(104, 1).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "a b " * 50,
        "a b " * 100,
    ]
    clusters_df = NearDuplicateDetector().classes(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert sort_rows(clusters_df) == [
        (0, 0, 2),
        (1, 0, 2),
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 1),
    ]


def test_buckets_split_across_blocks_match_brute_force(
    spark, monkeypatch, small_groups_are_heavy
):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_BYTES", 0)
    shared_prefix_texts = [
        f"{generate_text(100, 1)} {generate_text(12 + n % 20, 100 + n)}"
        for n in range(60)
    ]
    edited_texts = [
        replace_random_words(generate_text(150, 2), 1 + n % 4, n) for n in range(80)
    ]
    sliding_windows = [
        " ".join(generate_text(400, 3).split()[8 * n :][:100]) for n in range(25)
    ]
    near_duplicates = [
        replace_random_words(text, 1, 1000 + n)
        for n, text in enumerate(shared_prefix_texts[::3] + edited_texts[3::4])
    ]
    documents = list(
        enumerate(
            shared_prefix_texts
            + edited_texts
            + sliding_windows
            + near_duplicates
            + [edited_texts[0]] * 100
        )
    )
    clusters_df = NearDuplicateDetector(block_texts=5).classes(
        make_documents_df(spark, documents)
    )
    assert sort_rows(clusters_df) == cluster_by_brute_force(documents)


def test_keeps_one_unmodified_row_per_cluster(spark):
    documents = [
        *make_edge_case_documents(),
        (20, replace_random_words(generate_text(120, 5), 1, 1)),
    ]
    docs_df = make_documents_df(spark, documents)
    deduplicated_rows = NearDuplicateDetector().keep_first(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, 4, 5, 6, 6, None, 7, 8, 9, 10, 11, -(2**63), 2**63 - 1]
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_query_matches_brute_force(spark, corpus, documents):
    assert sort_rows(near_duplicate_classes(spark, corpus)) == cluster_by_brute_force(
        documents
    )
