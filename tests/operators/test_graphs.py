"""Tests for graph operators on paths of any length, checked against naive edge-by-edge traversal."""

from __future__ import annotations

import random
from itertools import pairwise
from unittest import mock

from shelfmark.operators import graphs
from tests.support import to_row_multiset


def walk_to_root(parents: dict, node: int) -> tuple:
    path = [node]
    while parents[path[-1]] in parents:
        if len(path) > len(parents):
            return node, None, None, None
        path.append(parents[path[-1]])
    return node, path[-1], len(path) - 1, parents[path[-1]] is None


def test_trace_roots_handles_long_chains_branches_and_cycles_in_few_iterations(frame):
    chain = random.Random(1).sample(range(1_000), 1_000)
    parents = {chain[0]: None, **{child: parent for parent, child in pairwise(chain)}}
    parents |= {child: chain[500] for child in range(2_000, 2_300)}
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2, -6: -99, -7: -6}
    with mock.patch.object(graphs, "stage", wraps=graphs.stage) as stage_spy:
        roots_df = graphs.trace_roots(
            frame("id bigint, parent bigint", *parents.items()), "id", "parent"
        )
    assert to_row_multiset(roots_df) == to_row_multiset(
        [walk_to_root(parents, node) for node in parents]
    )
    assert stage_spy.call_count <= 8


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((500, node) for node in range(100, 300)),
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges:
        endpoint_labels = {labels[a], labels[b]}
        labels = {
            node: min(endpoint_labels) if label in endpoint_labels else label
            for node, label in labels.items()
        }
    components_df = graphs.connected_components(frame("a bigint, b bigint", *edges))
    assert to_row_multiset(components_df) == to_row_multiset(
        [(node, label) for node, label in labels.items() if node != label]
    )


def test_link_by_shared_value_builds_star_instead_of_all_pairs(frame):
    df = frame(
        "id int, value string",
        (3, "x"),
        (1, "x"),
        (2, "x"),
        (4, "y"),
        (4, "y"),
        (5, None),
        (6, None),
    )
    assert to_row_multiset(
        graphs.link_by_shared_value(df, "id", "value")
    ) == to_row_multiset([(2, 1), (3, 1)])


def test_transitive_closure_terminates_on_cycles(frame):
    edges_df = frame(
        "child string, parent string", *pairwise("abcdec"), ("s", "s"), ("t", None)
    )
    ancestors_by_node = {
        "a": "bcde",
        "b": "cde",
        "c": "cde",
        "d": "cde",
        "e": "cde",
        "s": "s",
    }
    expected = [
        (node, ancestor)
        for node, ancestors in ancestors_by_node.items()
        for ancestor in ancestors
    ]
    assert to_row_multiset(
        graphs.transitive_closure(edges_df, "child", "parent")
    ) == to_row_multiset(expected)
