"""Apply and inspect branch edits to the assets table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.checks import duplicate_keys
from shelfmark.operators.combining import union_all
from shelfmark.operators.dedup import deduplicate_by_key
from shelfmark.operators.links import explode_references
from shelfmark.operators.skew import join_skewed
from shelfmark.operators.versions import (
    apply_edits,
    describe_changes,
    get_latest_edits,
    compute_net_changes,
)
from shelfmark.plans.branching.logs import filter_by_branches
from shelfmark.plans.common import (
    MAIN,
    count_annotations,
    build_asset_lookup,
    get_current_tables,
    open_catalogue,
    load_catalogue,
)
from shelfmark.session import run_in_parallel
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.schemas import ASSETS
from shelfmark.sources.workspace import stage


def build_asset_change(catalogue: Catalogue, edits: DataFrame) -> Change:
    """Build a change that deduplicates and applies edits (at most one per asset) in affected partitions only."""
    existing = catalogue.read(ASSETS).select("asset_id", "data_name")
    affected = union_all(
        [
            existing.join(edits, "asset_id", "left_semi"),
            duplicate_keys(existing, existing.columns),
        ]
    )

    def deduplicate_and_apply_edits(df: DataFrame) -> DataFrame:
        return apply_edits(deduplicate_by_key(df, "asset_id"), edits, "asset_id")

    return catalogue.rewriting(ASSETS, affected, deduplicate_and_apply_edits)


def count_deleted_asset_references(tables: Tables, edits: DataFrame) -> DataFrame:
    """Count the distinct annotations and the split lists that reference each deleted asset, per branch."""
    latest = get_latest_edits(
        edits.select("branch", "asset_id", "committed_at", "edit_id", "is_delete"),
        "asset_id",
    )
    deleted = stage(
        latest.filter("is_delete").join(
            build_asset_lookup(tables["assets"]), "asset_id", "left_semi"
        )
    )
    annotations = tables["annotations"].select("annotation_id", "asset_id")
    annotation_refs = count_annotations(
        join_skewed(annotations, build_asset_lookup(deleted), "asset_id", "left_semi"),
        "asset_id",
    )
    split_refs = explode_references(
        tables["splits"], "asset_ids", "asset_id"
    ).withColumn("list_count", F.lit(1))
    count_columns = ("annotation_count", "list_count")
    ref_counts = (
        union_all([annotation_refs, split_refs])
        .groupBy("asset_id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return (
        deleted.join(ref_counts, "asset_id")
        .select("branch", "asset_id", *count_columns)
        .fillna(0)
    )


def apply_branch_edits(
    spark: SparkSession, data: Source, *, branch: str = MAIN, output: str | None = None
) -> DataFrame:
    """Apply a branch's inserts, updates and deletes to the assets table, and return the committed table."""
    edit_log = get_current_tables(open_catalogue(spark, output), data)["branch_edits"]
    catalogue, latest = run_in_parallel(
        spark,
        lambda: load_catalogue(spark, data, output, ASSETS),
        lambda: stage(
            get_latest_edits(filter_by_branches(edit_log, branch), "asset_id")
        ),
    )
    catalogue.commit(build_asset_change(catalogue, latest))
    return catalogue.read(ASSETS)


def branch_diff(spark: SparkSession, data: Source) -> DataFrame:
    """List each branch's net asset inserts, deletes and updates, with the changed columns."""
    inputs = open_tables(spark, data)
    return describe_changes(
        compute_net_changes(inputs["assets"], inputs["branch_edits"], "asset_id"),
        "asset_id",
    )


def branch_broken_references(spark: SparkSession, data: Source) -> DataFrame:
    """Before a merge, list each branch's deleted assets that are still referenced by annotations or split lists."""
    inputs = open_tables(spark, data)
    return count_deleted_asset_references(inputs, inputs["branch_edits"])
