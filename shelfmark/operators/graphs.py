"""Iterative graph traversal to arbitrary depth.

Each iteration multiplies the distance covered, so the iteration count is logarithmic in the length of the longest
path. Each iteration's result is staged to truncate the query plan and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.skew import join_skewed
from shelfmark.sources.workspace import restage, stage

# Pointer jumps per staged iteration. They all join the same lookup table, so its shuffle is reused.
JUMPS_PER_STEP = 3


def trace_roots(nodes_df: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Return root_id, depth below that root, and is_complete for each node in a forest.

    A root is a node whose parent is null (is_complete is true) or missing from `nodes_df`. Nodes that cannot
    reach a root because of a cycle get null in all three columns.
    """
    parents_df = nodes_df.select(
        F.col(node_column).alias(parent_column), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    # `ancestor` is `depth` levels above the node; is_complete stays null until that ancestor is the root.
    current_df = stage(
        join_skewed(
            nodes_df.select(node_column, parent_column), parents_df, parent_column
        ).select(
            F.col(node_column).alias("node"),
            F.when(is_root, F.col(node_column))
            .otherwise(F.col(parent_column))
            .alias("ancestor"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            F.when(is_root, F.col(parent_column).isNull()).alias("is_complete"),
        )
    )
    is_resolved = F.col("is_complete").isNotNull()
    resolved_dfs: list[DataFrame] = []
    while True:
        resolved_dfs.append(current_df.filter(is_resolved))
        unresolved_df = current_df.filter(~is_resolved)
        # Depths are contiguous, so if an iteration resolves no nodes, the rest are in or below a cycle.
        if not all(
            current_df.agg(F.bool_or(is_resolved), F.bool_or(~is_resolved)).first()
        ):
            break
        current_df = stage(
            _jump_pointers(unresolved_df, union_all([*resolved_dfs, unresolved_df]))
        )
    result_df = union_all([*resolved_dfs, unresolved_df.select("node")])
    return result_df.select(
        F.col("node").alias(node_column),
        F.col("ancestor").alias("root_id"),
        "depth",
        "is_complete",
    )


def _jump_pointers(unresolved_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    """Advance ancestor pointers toward the root. Resolved nodes join on their own ID to avoid skew on the root's ID."""
    state = F.struct("ancestor", "depth", "is_complete")
    ancestors_df = all_nodes_df.select(F.col("node").alias("next"), state.alias("up"))
    is_unresolved = F.col("is_complete").isNull()
    next_state = F.col("up").withField("depth", F.col("depth") + F.col("up.depth"))
    for _ in range(JUMPS_PER_STEP):
        keyed_df = unresolved_df.withColumn(
            "next", F.when(is_unresolved, F.col("ancestor")).otherwise(F.col("node"))
        )
        joined_df = join_lookup(keyed_df, ancestors_df, "next").withColumn(
            "up", F.when(is_unresolved, next_state).otherwise(state)
        )
        unresolved_df = joined_df.select("node", "up.*")
    return unresolved_df


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, return each `node` and its `component`, the minimum node connected to it.

    The minimum node of each component is omitted. This alternates the large-star and small-star operations
    from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours are aggregated to
    their minimum and joined back rather than collected, so nodes may have any degree.
    """
    oriented_df = links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges_df = stage(oriented_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        large_star_df = restage(_large_star(edges_df), edges_df)
        edges_df = restage(_small_star(large_star_df), large_star_df)
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def link_by_shared_value(rows: DataFrame, node_column: str, value: str) -> DataFrame:
    """Link each node to the minimum node with the same non-null value, producing a star graph instead of all pairs."""
    rows = rows.filter(F.col(value).isNotNull()).select(
        F.col(node_column).alias("a"), F.col(value).alias("value")
    )
    bounds_df = rows.groupBy("value").agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    min_nodes_df = bounds_df.filter(F.col("b") < F.col("highest")).drop("highest")
    return (
        join_skewed(rows, min_nodes_df, "value", "inner")
        .filter("a != b")
        .select("a", "b")
    )


def _lowest_neighbours(edges_df: DataFrame, name: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_skewed(edges_df, _lowest_neighbours(edges_df, "low"), "low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges_df, _lowest_neighbours(edges_df, "high"), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("degree")
    )
    return degrees_df.filter("points_down = 1 AND degree > 1").isEmpty()


def transitive_closure(
    edges_df: DataFrame, child_column: str, parent_column: str
) -> DataFrame:
    """Return all distinct (node, ancestor) pairs in a hierarchy. Cycles are allowed."""
    closure_df = stage(edges_df.select(child_column, parent_column).dropna().distinct())
    pair_count, previous_count = closure_df.count(), 0
    while pair_count > previous_count:
        ancestors_df = closure_df.select(
            F.col(child_column).alias(parent_column),
            F.col(parent_column).alias("beyond"),
        )
        extended_df = join_lookup(
            closure_df, ancestors_df, parent_column, "inner"
        ).select(child_column, F.col("beyond").alias(parent_column))
        closure_df = restage(closure_df.unionByName(extended_df).distinct(), closure_df)
        pair_count, previous_count = closure_df.count(), pair_count
    return closure_df
