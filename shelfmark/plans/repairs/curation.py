"""Curation pipeline: a sequence of jobs on one stored catalogue, each reading what the previous one committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.links import explode_references
from shelfmark.plans.common import (
    MEMBERS_PER_LIST,
    count_annotations,
    build_asset_lookup,
    load_catalogue,
)
from shelfmark.plans.importing.datasets import IMPORTED_TABLES, import_delivery
from shelfmark.plans.importing.uploads import DEFAULT_USER, INBOX
from shelfmark.plans.repairs.assets import compact_asset_ids
from shelfmark.plans.repairs.duplicates import deduplicate_assets_by_uri
from shelfmark.plans.repairs.splits import build_chunked_split_lists
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, SPLITS


def curate_catalogue(
    spark: SparkSession,
    data: Source,
    *,
    bucket: str = INBOX,
    prefix: str = "",
    user: str = DEFAULT_USER,
    members_per_list: int = MEMBERS_PER_LIST,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate assets, compact ids, import uploads and rebuild the splits; summarize each stored asset.

    Each step commits separately, so an interrupted run can safely be retried. Returns old_asset_id (the id before
    this run, null for uploads), uri, asset_id, annotation_count and split_names (the splits containing the asset).
    """
    catalogue = load_catalogue(spark, data, output, *IMPORTED_TABLES)
    deduplicate_assets_by_uri(catalogue)
    id_mapping = compact_asset_ids(catalogue).selectExpr(
        "asset_id AS old_asset_id", "new_id AS asset_id"
    )
    import_delivery(
        catalogue,
        open_tables(spark, data)["stored_objects"],
        bucket,
        prefix,
        user,
        members_per_list,
    )
    catalogue.commit(
        catalogue.replacing(
            SPLITS, build_chunked_split_lists(catalogue, members_per_list)
        )
    )

    splits_by_asset = explode_references(
        catalogue.read(SPLITS), "asset_ids", "asset_id", "split_name"
    ).groupBy("asset_id")
    split_names = splits_by_asset.agg(
        F.array_join(F.sort_array(F.collect_set("split_name")), ",").alias(
            "split_names"
        )
    )
    return (
        build_asset_lookup(catalogue.read(ASSETS), "uri")
        .join(id_mapping, "asset_id", "left")
        .join(
            count_annotations(catalogue.read(ANNOTATIONS), "asset_id"),
            "asset_id",
            "left",
        )
        .join(split_names, "asset_id", "left")
        .select("old_asset_id", "uri", "asset_id", "annotation_count", "split_names")
        .fillna({"annotation_count": 0, "split_names": ""})
    )
