"""History, time travel and lineage queries over the version logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.dedup import keep_one_per_key
from shelfmark.operators.graphs import trace_roots
from shelfmark.operators.numbering import next_value
from shelfmark.operators.skew import join_skewed
from shelfmark.plans.branching.logs import build_branch_version, filter_by_branches
from shelfmark.plans.common import MAIN, build_asset_lookup
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import ASSETS


def build_validity_periods(
    assets: DataFrame, edits: DataFrame, *columns: str
) -> DataFrame:
    """Build SCD Type 2 asset history from one branch's edits, with each version valid over [valid_from, valid_to).

    The row in `assets` is the initial version, with null valid_from and edit_id. A delete only closes a period.
    If an asset has several edits with the same timestamp, only the one with the highest edit_id applies.
    """
    deduplicated_edits = keep_one_per_key(
        edits.select("asset_id", "committed_at", "edit_id", "is_delete", *columns),
        ["asset_id", "committed_at"],
        [F.desc("edit_id")],
    )
    edited_versions = next_value(
        deduplicated_edits, "committed_at", "valid_to", "asset_id", sample_from=edits
    ).filter("NOT is_delete")
    first_edits = edits.groupBy("asset_id").agg(F.min("committed_at").alias("valid_to"))
    initial_versions = build_asset_lookup(assets, *columns).join(
        first_edits, "asset_id", "left"
    )
    versions = edited_versions.unionByName(initial_versions, allowMissingColumns=True)
    return versions.select(
        "asset_id",
        F.col("committed_at").alias("valid_from"),
        "valid_to",
        "edit_id",
        *columns,
    )


def compare_with_parents(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's file_count, plus files_added and files_removed vs. its parent (null if it's missing)."""
    metadata_columns = ("snapshot_id", "branch", "table_name", "operation")
    snapshot_files = snapshots.select(
        *metadata_columns,
        "parent_id",
        F.array_distinct(F.array_compact("data_files")).alias("files"),
    )
    parents = snapshot_files.select(
        F.col("snapshot_id").alias("parent_id"), F.col("files").alias("earlier")
    )
    parent_files = F.when(F.col("parent_id").isNull(), F.array()).otherwise(
        F.col("earlier")
    )
    return join_skewed(snapshot_files, parents, "parent_id").select(
        *metadata_columns,
        F.array_size("files").alias("file_count"),
        F.array_size(F.array_except("files", parent_files)).alias("files_added"),
        F.array_size(F.array_except(parent_files, "files")).alias("files_removed"),
    )


def asset_history(
    spark: SparkSession, data: Source, *, branch: str = MAIN
) -> DataFrame:
    """Derive the validity period of each asset version from a branch's edit log."""
    inputs = open_tables(spark, data)
    edits = filter_by_branches(inputs["branch_edits"], branch)
    return build_validity_periods(
        inputs["assets"], edits, "data_name", "uri", "location"
    )


def assets_as_of(
    spark: SparkSession,
    data: Source,
    *,
    branch: str = MAIN,
    moment: datetime | None = None,
) -> DataFrame:
    """Return a branch's assets as of `moment` (latest by default), to reproduce an export or revert an edit."""
    inputs = open_tables(spark, data)
    edits = inputs["branch_edits"]
    visible_edits = (
        edits
        if moment is None
        else edits.filter(F.col("committed_at") <= F.lit(moment))
    )
    return build_branch_version(ASSETS, inputs["assets"], visible_edits, branch)


def snapshot_lineage(spark: SparkSession, data: Source) -> DataFrame:
    """Trace each snapshot to its oldest retained ancestor, to show how far it can be rolled back."""
    return trace_roots(
        open_tables(spark, data)["table_snapshots"], "snapshot_id", "parent_id"
    )


def snapshot_changes(spark: SparkSession, data: Source) -> DataFrame:
    """Count the files added and removed by each commit, to identify commits to roll back and expensive rewrites."""
    return compare_with_parents(open_tables(spark, data)["table_snapshots"])
