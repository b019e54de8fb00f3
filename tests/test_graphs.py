"""Tests comparing connected components, shortest paths and similarity joins with brute-force results."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from shelftrace.operators.graphs import connected_components, compute_shortest_hops
from shelftrace.operators.similarity import find_similar_pairs
from tests.builders import values


def make_edges_df(spark, edges, *column_names):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, zip(*edges)))))
    )


def test_connected_components_handles_long_chain_hub_and_random_edges(
    spark, either_way
):
    rng = Random(1)
    edges = list(pairwise(rng.sample(range(1000, 1200), 200)))
    edges += [(599, spoke) for spoke in range(500, 700)]
    edges += [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        values(
            connected_components(make_edges_df(spark, edges, "a", "b")), "node", "root"
        )
        == expected
    )


def test_shortest_hops_handles_long_chain_cycles_shortcuts_and_unreachable_nodes(spark):
    rng = Random(2)
    edges = [
        (None, 0),
        *pairwise(range(600)),
        (599, 10),
        (300, 300),
        (100, 200),
        (900, 50),
        (None, 1000),
    ]
    edges += [(700, 701), (701, 702), (702, 700)]
    edges += [(rng.randrange(1000, 1030), rng.randrange(1000, 1030)) for _ in range(70)]
    hops, frontier = {None: 0}, [None]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                frontier.append(target)
    del hops[None]
    actual_df = compute_shortest_hops(make_edges_df(spark, edges, "source", "target"))
    assert values(actual_df, "target", "hops") == sorted(hops.items())


@pytest.mark.parametrize(
    "threshold", [Fraction(7, 10), Fraction(11, 20), Fraction(1)], ids=str
)
def test_similar_pairs_match_brute_force_jaccard_across_set_sizes(spark, threshold):
    rng, items = Random(3), []
    vocabulary = [f"w{index}" for index in range(120)]
    for size in [0, 1, 2, 3, 5, 7, 10, 18, 22, 24, 25, 28, 34, 36, 80]:
        base_words = rng.sample(vocabulary, size)
        for _ in range(14):
            sampled_words = rng.sample(base_words, size - rng.randrange(size // 3 + 1))
            words = list(
                dict.fromkeys(
                    sampled_words + rng.sample(vocabulary, rng.randrange(size // 4 + 2))
                )
            )
            items.append(
                {"item": len(items), "block": rng.choice("xxy"), "words": words}
            )
    expected = []
    for a, b in combinations(items, 2):
        intersection = set(a["words"]) & set(b["words"])
        union = set(a["words"]) | set(b["words"])
        if (
            union
            and a["block"] == b["block"]
            and Fraction(len(intersection), len(union)) >= threshold
        ):
            expected.append((a["item"], b["item"], len(intersection) / len(union)))
    actual_df = find_similar_pairs(
        spark.createDataFrame(pa.Table.from_pylist(items)), threshold
    )
    assert expected and values(actual_df, "a", "b", "similarity") == expected
