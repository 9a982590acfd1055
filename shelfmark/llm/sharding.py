"""Sharding by balanced label propagation: co-locate linked documents in evenly sized shards.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). In each round, a
join finds the shard that holds the most neighbours of each linked document. Candidate moves are aggregated into
groups, and quotas approve the highest-gain groups that leave no shard over capacity. Unlinked documents can't affect
the edge cut, so they are assigned last to balance the shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.numbering import running_total
from shelfmark.operators.skew import join_skewed
from shelfmark.sources.inputs import create_small_dataframe
from shelfmark.sources.workspace import release_staged, restage, stage

# Each round collects at most MAX_MOVE_GROUPS rows to the driver, or one per pair of shards if that is more.
MAX_SHARDS = 1_024
MAX_MOVE_GROUPS = 65_536
GAIN_CLASSES = 4
# Stop early if a smaller fraction of candidate moves (by size) is approved, since the target shards are full.
MIN_APPROVED_FRACTION = 0.01

# The order in which documents are assigned to shards. Small ones come last because they allow the finest balancing.
_LINKED, _LARGE, _SMALL = range(3)


class MoveGroup(NamedTuple):
    """Candidate moves from one shard to another, with their total document `size`. Lower ranks have higher gain."""

    rank: int
    source: int
    target: int
    size: int


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's contiguous zero-based index in its shard, ordered by `doc_id`.

    `docs` has `doc_id` and `size`, and is shuffled, so exclude text columns. `links` has pairs of ids `a` and `b`.
    Each shard's total size is within `tolerance` of the mean, plus or minus the largest document. Every round reduces
    the edge cut. A cluster too large for a shard fills one, and the remainder stays spread over the others.

    Sizes that are null or below 1 count as 1. Rows with the same id, including null, go to the same shard. Links are
    deduplicated; self-links and links to null or unknown ids are ignored. Ties go to the lowest shard number, and the
    result doesn't depend on how the input is partitioned.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards, not {num_shards}")
    symmetric_links = links.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    edges = stage(symmetric_links.distinct())
    nodes, totals = _compute_node_offsets(docs, edges)
    mean_load = sum(totals) / num_shards

    assignments = stage(
        _assign_by_water_filling(nodes, totals, _LINKED, [0] * num_shards)
    )
    loads = _compute_shard_loads(assignments, num_shards)
    for round_index in range(max_rounds):
        candidates = _find_move_candidates(
            assignments,
            edges,
            max(1, MAX_MOVE_GROUPS // num_shards**2),
            seed=round_index,
        )
        groups = [
            MoveGroup(*row)
            for row in candidates.groupBy("rank", "shard", "target")
            .agg(F.sum("size"))
            .collect()
        ]
        quotas, loads = compute_move_quotas(
            groups,
            loads,
            mean_load * (1 - tolerance),
            mean_load * (1 + tolerance),
            sum(totals[_LARGE:]),
        )
        if not quotas:
            release_staged(candidates)
            break
        assignments = restage(
            _apply_moves(assignments, candidates, quotas), assignments, candidates
        )
        moved_size = sum(
            group.size
            for group in groups
            if group.rank <= quotas.get((group.source, group.target), -1)
        )
        if moved_size < MIN_APPROVED_FRACTION * sum(group.size for group in groups):
            break

    large_assignments = _assign_by_water_filling(nodes, totals, _LARGE, loads)
    small_assignments = _assign_by_water_filling(
        nodes,
        totals,
        _SMALL,
        [
            a + b
            for a, b in zip(loads, _compute_shard_loads(large_assignments, num_shards))
        ],
    )
    all_assignments = union_all(
        [assignments, large_assignments, small_assignments]
    ).drop("size")
    sharded = restage(
        join_lookup(docs.drop("shard"), all_assignments, "doc_id", nulls_match=True),
        edges,
        nodes,
        assignments,
    )
    return running_total(sharded, F.lit(1), "slot", "shard", "doc_id").withColumn(
        "slot", F.col("slot") - 1
    )


def compute_move_quotas(
    groups: Iterable[MoveGroup],
    loads: Sequence[int],
    min_load: float,
    max_load: float,
    ballast: int,
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return a round's quotas, as the maximum approved rank per (source, target) pair, and the new shard loads.

    All groups start out approved, so that shards can swap documents. The lowest-gain groups are then rejected until
    no shard has grown beyond `max_load`, and `ballast`, the total size of the unlinked documents still to be
    assigned, is enough to bring the shards that shrank back up to `min_load`.
    """
    approved, new_loads = set(groups), list(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for group in sorted(approved):
        incoming[group.target].append(group)
        outgoing[group.source].append(group)
        new_loads[group.source] -= group.size
        new_loads[group.target] += group.size

    def reject_lowest_gain(queue: list[MoveGroup]) -> None:
        if (group := queue.pop()) in approved:
            approved.remove(group)
            new_loads[group.source] += group.size
            new_loads[group.target] -= group.size

    while True:
        if overloaded := [
            shard
            for shard, load in enumerate(new_loads)
            if load > max(max_load, loads[shard])
        ]:
            for shard in overloaded:
                reject_lowest_gain(incoming[shard])
            continue
        underloaded = [
            shard
            for shard, load in enumerate(new_loads)
            if load < min(min_load, loads[shard])
        ]
        if (
            not underloaded
            or sum(max(0, min_load - load) for load in new_loads) <= ballast
        ):
            return {
                (group.source, group.target): group.rank for group in sorted(approved)
            }, new_loads
        for shard in underloaded:
            reject_lowest_gain(outgoing[shard])


def _compute_node_offsets(
    docs: DataFrame, edges: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return each id's `size`, `kind` and `end` offset (cumulative size in kind order), and the total size per kind."""
    sizes = docs.groupBy("doc_id").agg(
        F.sum(F.greatest(F.col("size").cast("long"), F.lit(1))).alias("size")
    )
    linked = edges.select("doc_id", F.lit(_LINKED).alias("kind")).distinct()
    flagged = stage(sizes.join(linked, "doc_id", "left"))
    is_large = F.col("size") > (
        flagged.agg(F.floor(F.try_divide(F.sum("size"), F.count("*")))).first()[0] or 0
    )
    kind = F.coalesce("kind", F.when(is_large, _LARGE).otherwise(_SMALL))
    with_sort_keys = flagged.withColumns({"kind": kind, "lot": F.xxhash64("doc_id")})
    totals = dict(with_sort_keys.groupBy("kind").agg(F.sum("size")).collect())
    nodes = restage(
        running_total(
            with_sort_keys, F.col("size"), "end", [], ["kind", "lot", "doc_id"]
        ),
        flagged,
    )
    return nodes, [totals.get(kind, 0) for kind in (_LINKED, _LARGE, _SMALL)]


def _assign_by_water_filling(
    nodes: DataFrame, totals: Sequence[int], kind: int, loads: Sequence[int]
) -> DataFrame:
    """Assign the nodes of one kind to shards by water-filling: raise the least-loaded shards to a common load."""
    cumulative_loads = enumerate(accumulate(sorted(loads)), 1)
    target_load = min(
        (totals[kind] + cumulative_load) / count
        for count, cumulative_load in cumulative_loads
    )
    boundaries = list(
        accumulate(
            (max(0.0, target_load - load) for load in loads),
            initial=float(sum(totals[:kind])),
        )
    )[1:-1]
    midpoint = F.col("end") - F.col("size") / 2
    shard = F.size(
        F.filter(
            F.lit(boundaries).cast("array<double>"),
            lambda boundary: boundary <= midpoint,
        )
    )
    return nodes.filter(F.col("kind") == kind).select(
        "doc_id", "size", shard.alias("shard")
    )


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _find_move_candidates(
    assignments: DataFrame, edges: DataFrame, num_ranks: int, seed: int
) -> DataFrame:
    """Return documents with more neighbours in a `target` shard than in their own, with their move group's `rank`.

    Of two neighbours, only the one with the higher gain may move; otherwise they could swap shards indefinitely.
    """
    neighbour_shards = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        join_skewed(edges, neighbour_shards, "neighbour", "inner")
        .groupBy("doc_id", "target")
        .count()
    )
    same_shard_count = F.max(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best_target = F.max_by("target", F.col("count") * MAX_SHARDS - F.col("target"))
    candidates = stage(
        neighbour_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            best_target.alias("target"),
            (F.max("count") - same_shard_count).alias("gain"),
            F.sum("count").alias("degree"),
        )
        .filter("gain > 0")
        .withColumn(
            "claim",
            F.struct(
                "gain",
                "degree",
                F.xxhash64("doc_id", F.lit(seed)).alias("luck"),
                "doc_id",
            ),
        )
    )
    neighbour_priorities = candidates.select(
        F.col("doc_id").alias("neighbour"), F.col("claim").alias("rival")
    )
    max_priorities = (
        join_skewed(edges, neighbour_priorities, "neighbour", "inner")
        .groupBy("doc_id")
        .agg(F.max("rival").alias("rival"))
    )
    eligible = candidates.join(max_priorities, "doc_id", "left").filter(
        "rival IS NULL OR claim > rival"
    )
    gain_class = F.greatest(GAIN_CLASSES - 1 - F.floor(F.log2("gain")), F.lit(0))
    rank = F.floor(
        (gain_class * num_ranks + F.pmod("claim.luck", F.lit(num_ranks))) / GAIN_CLASSES
    )
    return restage(
        eligible.select("doc_id", "size", "shard", "target", rank.alias("rank")),
        candidates,
    )


def _apply_moves(
    assignments: DataFrame, candidates: DataFrame, quotas: dict[tuple[int, int], int]
) -> DataFrame:
    rows = [(source, target, rank) for (source, target), rank in quotas.items()]
    # Small enough to broadcast: at most one row per pair of shards.
    rank_limits = F.broadcast(
        create_small_dataframe(
            assignments.sparkSession, rows, "shard int, target int, last_rank long"
        )
    )
    moves = (
        candidates.join(rank_limits, ["shard", "target"])
        .filter("rank <= last_rank")
        .select("doc_id", "target")
    )
    return assignments.join(moves, "doc_id", "left").select(
        "doc_id", "size", F.coalesce("target", "shard").alias("shard")
    )
