"""Tests comparing graph algorithms with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from jotflow.operators.graph import connected_components
from jotflow.operators.tags import (
    find_nearest_routed_tags,
    cluster_spelling_variants,
    compute_tag_cooccurrence,
)
from tests.helpers import ROUTES, make_df, collect_sorted_rows, make_task


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_component(assignments):
    return {
        frozenset(
            node for node, node_component in assignments if node_component == component
        )
        for _, component in assignments
    }


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def make_tagged_tasks_df(spark, tag_lists):
    return make_df(
        spark,
        "tasks",
        [
            make_task(f"t{n}", " ".join(f"#{tag}" for tag in tags))
            for n, tags in enumerate(tag_lists)
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    assignments = collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges)), "node", "component"
    )
    nodes = {node for edge in edges for node in edge}
    assert len(assignments) == len(nodes)
    assert group_by_component(assignments) == find_connected_components(nodes, edges)


@pytest.mark.parametrize("piece", [3, 256])
def test_spelling_variant_clusters_match_brute_force(spark, piece):
    rng = random.Random(piece)
    tags = sorted(
        {"".join(rng.choices("ab𠮷", k=rng.randint(4, 8))) for _ in range(150)}
    )
    edges = [
        (a, b)
        for a, b in combinations(tags, 2)
        if min(len(a), len(b)) >= 5 and is_one_edit_apart(a, b)
    ]
    clusters_df = cluster_spelling_variants(
        make_tagged_tasks_df(spark, [[tag] for tag in tags]), piece
    )
    assert group_by_component(
        collect_sorted_rows(clusters_df, "tag", "family_tag")
    ) == find_connected_components(tags, edges)


def test_long_tags_are_compared_without_truncation(spark):
    prefix = "ab" * 10_000
    clusters_df = cluster_spelling_variants(
        make_tagged_tasks_df(spark, [[prefix + "c"], [prefix + "d"], [prefix + "xyz"]])
    )
    assert collect_sorted_rows(clusters_df, "family_size") == [(1,), (2,), (2,)]


def test_tag_cooccurrence_counts_pairs_across_chunks(spark):
    rng = random.Random(0)
    tag_lists = [rng.choices("abcdefghijkl", k=rng.randrange(12)) for _ in range(40)]
    pair_counts = Counter(
        pair for tags in tag_lists for pair in combinations(dict.fromkeys(tags), 2)
    )
    expected = {
        (
            *sorted(pair),
            pair_counts[pair] + pair_counts[pair[::-1]],
            pair_counts[tuple(sorted(pair))],
        )
        for pair in list(pair_counts)
    }
    cooccurrence_df = compute_tag_cooccurrence(
        make_tagged_tasks_df(spark, tag_lists), piece=3
    )
    assert collect_sorted_rows(
        cooccurrence_df, "tag_a", "tag_b", "together", "a_first"
    ) == sorted(expected)


def test_nearest_routed_tag_minimizes_hops_and_breaks_ties_alphabetically(spark):
    chain = ["plants", "a", "b", "c", "d", "e", "garden"]
    tasks_df = make_tagged_tasks_df(
        spark, [*zip(chain, chain[1:]), ["scratch", "x"], ["_default", "y"]]
    )
    assert collect_sorted_rows(
        find_nearest_routed_tags(tasks_df, make_df(spark, "routes", ROUTES)),
        "tag",
        "hops",
        "routed_tag",
    ) == [
        ("_default", None, None),
        ("a", 1, "plants"),
        ("b", 2, "plants"),
        ("c", 3, "garden"),
        ("d", 2, "garden"),
        ("e", 1, "garden"),
        ("garden", 0, "garden"),
        ("plants", 0, "plants"),
        ("scratch", None, None),
        ("x", None, None),
        ("y", None, None),
    ]
