"""Detect and resolve merge conflicts. An asset conflicts if two branches changed it in different ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import first_matching_rule
from shelfmark.operators import versions
from shelfmark.operators.checks import get_max_id
from shelfmark.operators.combining import union_all
from shelfmark.operators.numbering import assign_dense_ids
from shelfmark.plans.branching.logs import build_edit_log_changes, filter_by_branches
from shelfmark.plans.common import MAIN, load_catalogue
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import ASSETS, BRANCH_EDITS
from shelfmark.sources.workspace import stage


def find_conflicts(changes: DataFrame, source: str) -> DataFrame:
    """Return the conflicts from merging `source` into each other branch: target_branch, asset_id and kind."""
    conflict_rules = {
        "both_added": F.col("old").isNull(),
        f"deleted_on_{source}": F.col("incoming").isNull(),
        "deleted_on_target": F.col("new").isNull(),
    }
    conflicts = versions.find_overlapping_changes(changes, "asset_id", source).filter(
        "is_conflict"
    )
    kind = first_matching_rule(conflict_rules, "both_changed")
    return conflicts.select(
        F.col("branch").alias("target_branch"), "asset_id", kind.alias("kind")
    )


def reassign_conflicting_ids(
    assets: DataFrame, edits: DataFrame, fixed_branch: str, remapped_branch: str
) -> DataFrame:
    """Assign new ids to inserts on `remapped_branch` whose id `fixed_branch` used for a different new asset.

    Returns old_asset_id and the row with its new asset_id. New ids start after the maximum used by any branch
    and are assigned in old_asset_id order.
    """
    changes = versions.compute_net_changes(
        assets, filter_by_branches(edits, fixed_branch, remapped_branch), "asset_id"
    )
    overlaps = versions.find_overlapping_changes(changes, "asset_id", fixed_branch)
    conflicts = overlaps.filter("is_conflict AND old IS NULL").select(
        F.col("asset_id").alias("old_asset_id"), "new.*"
    )
    max_id = get_max_id(
        assets.select("asset_id").union(edits.select("asset_id")), "asset_id"
    )
    return assign_dense_ids(stage(conflicts), max_id, "old_asset_id")


def merge_dry_run(
    spark: SparkSession, data: Source, *, source: str = MAIN
) -> DataFrame:
    """List the assets that would conflict if `source` were merged into each other branch, without modifying data."""
    inputs = open_tables(spark, data)
    return find_conflicts(
        versions.compute_net_changes(
            inputs["assets"], inputs["branch_edits"], "asset_id"
        ),
        source,
    )


def merge_versions(
    spark: SparkSession, data: Source, *, ours: str = MAIN, theirs: str = "review"
) -> DataFrame:
    """Run a row-level three-way merge of two branches' assets and flag the conflicts."""
    inputs = open_tables(spark, data)
    edits = versions.get_latest_edits(
        filter_by_branches(inputs["branch_edits"], ours, theirs), "asset_id"
    )
    return versions.merge_edited_versions(
        inputs["assets"], edits, "asset_id", ours, theirs
    )


def merge_by_column(
    spark: SparkSession, data: Source, *, source: str = MAIN
) -> DataFrame:
    """For each asset that two branches updated differently, list the conflicting columns or propose a merged row."""
    inputs = open_tables(spark, data)
    changes = versions.compute_net_changes(
        inputs["assets"], inputs["branch_edits"], "asset_id"
    )
    merged = versions.merge_by_column(
        versions.find_overlapping_changes(changes, "asset_id", source), "asset_id"
    )
    return merged.withColumnRenamed("branch", "target_branch")


def renumber_clashing_inserts(
    spark: SparkSession,
    data: Source,
    *,
    keeping: str = MAIN,
    moving: str = "review",
    output: str | None = None,
) -> DataFrame:
    """Assign new ids to inserts on branch `moving` that conflict with inserts on `keeping`; return the id mapping."""
    catalogue = load_catalogue(spark, data, output, ASSETS, BRANCH_EDITS)
    remapped = stage(
        reassign_conflicting_ids(
            catalogue.read(ASSETS), catalogue.read(BRANCH_EDITS), keeping, moving
        )
    )
    if not remapped.isEmpty():
        deletes = remapped.selectExpr("old_asset_id AS asset_id", "true AS is_delete")
        edits = union_all(
            [deletes, remapped.withColumn("is_delete", F.lit(False))]
        ).withColumn("branch", F.lit(moving))
        catalogue.commit(*build_edit_log_changes(catalogue, {ASSETS: edits}))
    return remapped.select("old_asset_id", "asset_id", "data_name", "uri")
