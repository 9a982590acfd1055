"""Incremental exports of a branch's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.links import ForeignKey, reference_closure
from shelfmark.operators.versions import changes_to_edits, compute_net_changes
from shelfmark.plans.branching.logs import filter_by_branches
from shelfmark.plans.common import ANNOTATION_CATEGORY, ASSET_LINKS, MAIN, get_row_keys
from shelfmark.plans.exporting.selections import prune_export_columns
from shelfmark.sources.exports import Export
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.locations import Location
from shelfmark.sources.schemas import ASSETS
from shelfmark.sources.workspace import output_folder, stage

# A changed asset is exported with its annotations, their categories and the asset's own metadata.
ASSET_ANNOTATIONS = ForeignKey(
    "assets", "asset_id", "annotations", "asset_id", is_to_many=True
)
CHANGE_LINKS = (ASSET_ANNOTATIONS, ANNOTATION_CATEGORY, *ASSET_LINKS)


def export_changes(
    tables: Tables, changes: DataFrame, folder: str | Location
) -> DataFrame:
    """Export a branch's upserted assets with their related rows, and list its deletes in `deleted_assets`.

    Returns table_name, row_key and action ('put' or 'delete') for each distinct exported row.
    """
    edits = stage(changes_to_edits(changes, "asset_id"))
    upserts = edits.filter("NOT is_delete").select(*ASSETS.columns)
    deletes = edits.filter("is_delete").select("asset_id")
    related_tables = reference_closure(
        "assets", upserts, tables, CHANGE_LINKS, hold=stage
    )
    export = Export.begin(changes.sparkSession, folder)
    export.write_lines(
        prune_export_columns(export, related_tables, CHANGE_LINKS)
        | {"deleted_assets": deletes}
    )
    export.publish()
    upsert_keys = get_row_keys(related_tables).withColumn("action", F.lit("put"))
    return upsert_keys.unionByName(
        get_row_keys({"assets": deletes}).withColumn("action", F.lit("delete"))
    )


def export_branch_changes(
    spark: SparkSession, data: Source, *, branch: str = MAIN, output: str | None = None
) -> DataFrame:
    """Export a branch's asset changes with related rows and tombstones, and return the exported keys."""
    inputs = open_tables(spark, data)
    changes = compute_net_changes(
        inputs["assets"], filter_by_branches(inputs["branch_edits"], branch), "asset_id"
    )
    return export_changes(inputs, changes, output_folder(spark, output, "export"))
