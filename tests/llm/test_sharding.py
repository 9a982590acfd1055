"""Tests that label propagation produces balanced shards with few cross-shard links."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import queries
from shelfmark.llm.sharding import MoveGroup, assign_shards, compute_move_quotas
from tests.llm.support import index_by_doc_id
from tests.support import to_row_multiset, read_input_rows, to_records


def assert_shards_balanced_and_contiguous(
    rows: list[dict], n_shards: int, tolerance: float
) -> None:
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        loads[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    mean_load = loads.total() / n_shards
    assert sorted(loads) == list(range(n_shards))
    assert all(
        abs(load - mean_load) <= tolerance * mean_load for load in loads.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_move_quotas_allow_swaps_within_shard_load_bounds():
    swap_moves = [
        MoveGroup(0, 0, 1, 30),
        MoveGroup(0, 1, 0, 28),
        MoveGroup(1, 0, 1, 10),
    ]
    assert compute_move_quotas(swap_moves, [100, 100], 95, 105, ballast=0) == (
        {(0, 1): 0, (1, 0): 0},
        [98, 102],
    )
    outbound_moves = [MoveGroup(0, 0, 1, 5), MoveGroup(1, 0, 2, 5)]
    assert compute_move_quotas(outbound_moves, [100] * 3, 95, 105, ballast=0) == (
        {(0, 1): 0},
        [95, 105, 100],
    )
    assert compute_move_quotas(outbound_moves, [100] * 3, 95, 105, ballast=5) == (
        {(0, 1): 0, (0, 2): 1},
        [90, 105, 105],
    )


def test_colocates_communities_when_all_documents_have_links(frame):
    rng = random.Random(0)
    edges = [(n, n - n % 12 + rng.randrange(12)) for n in range(480) for _ in range(2)]
    docs = frame(
        "doc_id long, size long", *((n, rng.randint(8, 12)) for n in range(480))
    )
    assignments = index_by_doc_id(
        assign_shards(
            docs, frame("a long, b long", *edges), 4, tolerance=0.05, max_rounds=5
        )
    )
    assert_shards_balanced_and_contiguous(list(assignments.values()), 4, 0.06)
    # With random assignment, 75% of the links would cross shards.
    assert sum(
        assignments[a]["shard"] != assignments[b]["shard"] for a, b in edges
    ) < 0.25 * len(edges)


def test_splits_oversized_component_independently_of_input_partitioning(frame):
    docs = frame("doc_id long, size long", *((n, 10 + n % 7) for n in range(3_000)))
    links = frame("a long, b long", *((n, 0) for n in range(1, 1_000)))
    assignments = to_records(assign_shards(docs, links, 8))
    assert_shards_balanced_and_contiguous(assignments, 8, 0.015)
    assert (
        Counter(
            row["shard"] for row in assignments if row["doc_id"] < 1_000
        ).most_common(1)[0][1]
        > 350
    )
    assert to_row_multiset(
        assign_shards(docs.repartition(5), links.repartition(2), 8)
    ) == to_row_multiset(assignments)


def test_handles_edge_case_rows_and_links(frame):
    docs = frame(
        "doc_id long, size int",
        (1, 5),
        (1, 5),
        (None, 3),
        (None, None),
        (2, 0),
        (3, -4),
        (4, 2_000_000_000),
    )
    links = frame("a long, b long", (1, 1), (1, None), (2, 3), (3, 2), (2, 3), (2, 99))
    conflicting_columns_df = docs.withColumns(
        {name: F.lit("mine") for name in ("shard", "slot", "kind")}
    )
    assignments = to_records(assign_shards(conflicting_columns_df, links, 3))
    assert to_row_multiset(
        [(row["doc_id"], row["size"]) for row in assignments]
    ) == to_row_multiset(docs)
    assert len({(row["doc_id"], row["shard"]) for row in assignments}) == 5
    assert len({(row["shard"], row["slot"]) for row in assignments}) == 7
    assert all(
        row["shard"] in range(3) and row["kind"] == "mine" for row in assignments
    )


def test_handles_empty_input_and_rejects_too_many_shards(frame):
    docs = frame("doc_id long, size long")
    links = frame("a long, b long")
    assert assign_shards(docs, links, 1).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(docs, links, 5_000)


def test_sample_corpus_has_balanced_shards_and_colocated_duplicates(spark, sample):
    assignments = index_by_doc_id(queries.shard_assignment(spark, sample))
    shards_by_text = defaultdict(set)
    assert_shards_balanced_and_contiguous(list(assignments.values()), 16, 0.02)
    for row in read_input_rows(sample, "documents"):
        assignment = assignments.pop(row["doc_id"])
        text = row["text"].encode()
        assert (assignment["size"], assignment["text_crc32"]) == (
            len(text) + 1,
            zlib.crc32(text),
        )
        assert (assignment["law"], assignment["grown_shard"]) == ("bytes", None)
        shards_by_text[text].add(assignment["shard"])
    assert not assignments
    assert all(len(shards) == 1 for shards in shards_by_text.values())
