"""Detect and remove duplicate records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import is_address
from shelfmark.functions.columns import Names
from shelfmark.operators import dedup
from shelfmark.operators.combining import union_all
from shelfmark.operators.graphs import connected_components, link_by_shared_value
from shelfmark.operators.skew import join_skewed
from shelfmark.operators.vocabulary import update_list_elements
from shelfmark.plans.common import (
    build_asset_lookup,
    get_current_tables,
    build_file_lookup,
    open_catalogue,
    load_catalogue,
    get_tie_breakers,
)
from shelfmark.plans.repairs.lookups import build_delete_change, build_update_change
from shelfmark.session import run_in_parallel
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.objects import compute_content_digests
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, SPLITS
from shelfmark.sources.workspace import release_staged, stage

SHAPE_COLUMNS = (
    "asset_id",
    "annotation_type",
    "category_id",
    "category_ids",
    "geometry",
)

# Annotations deduplicated on SHAPE_COLUMNS: one complete row per group, with the group's id and row counts.
DISTINCT_ANNOTATIONS = replace(
    ANNOTATIONS,
    name="distinct_annotations",
    ddl=f"{ANNOTATIONS.ddl}, id_count bigint, row_count bigint",
)


def deduplicate_assets_by_uri(catalogue: Catalogue) -> None:
    """Keep the lowest asset_id for each valid URI, and remap annotations and split lists to it."""
    assets_with_valid_uri = catalogue.read(ASSETS).filter(is_address("uri"))
    edges = link_by_shared_value(assets_with_valid_uri, "asset_id", "uri").distinct()
    id_mapping = stage(
        edges.select(F.col("a").alias("asset_id"), F.col("b").alias("survivor"))
    )
    splits = catalogue.read(SPLITS)
    changes = run_in_parallel(
        catalogue.spark,
        lambda: build_delete_change(catalogue, ASSETS, id_mapping.select("asset_id")),
        lambda: build_update_change(
            catalogue,
            ANNOTATIONS,
            id_mapping,
            {"asset_id": "asset_id"},
            {"asset_id": "survivor"},
        ),
        lambda: catalogue.replacing(
            SPLITS,
            update_list_elements(
                splits, "asset_ids", id_mapping, "asset_id", "survivor"
            ),
        ),
    )
    catalogue.commit(*changes)


def group_duplicate_assets(assets: DataFrame, objects: DataFrame) -> DataFrame:
    """Find connected components of assets that share a URI, file content or capture metadata.

    Returns asset_id, group_id and group_size. Content is compared by SHA-256, so file bytes are never shuffled.
    """
    digests = build_file_lookup(compute_content_digests(objects), "digest")
    # Equal URIs have equal digests, and a digest can't collide with a URI, so one key covers both match types.
    file_key = F.coalesce("digest", F.when(is_address("uri"), F.col("uri")))
    files = stage(
        join_skewed(assets.select("asset_id", "uri"), digests, "uri").select(
            "asset_id", file_key.alias("file")
        )
    )
    capture_columns = ["data_name", "filename", "timestamp"]
    captures = assets.dropna(subset=capture_columns).withColumn(
        "capture", F.struct(*capture_columns)
    )
    edges = union_all(
        [
            link_by_shared_value(files, "asset_id", "file"),
            link_by_shared_value(captures, "asset_id", "capture"),
        ]
    )

    non_root_members = connected_components(edges).selectExpr(
        "node AS asset_id", "component AS group_id"
    )
    release_staged(files)
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = union_all(
        [
            join_skewed(non_root_members, group_sizes, "group_id"),
            group_sizes.withColumn("asset_id", F.col("group_id")),
        ]
    )
    grouped = build_asset_lookup(assets).join(members, "asset_id", "left")
    return grouped.withColumn("group_id", F.coalesce("group_id", "asset_id")).fillna(
        {"group_size": 1}
    )


def keep_one_per_key(
    spark: SparkSession, data: Source, *, table: str = "assets", key: Names = "uri"
) -> DataFrame:
    """Deduplicate a table by key, keeping the complete row with the lowest id. Defaults to one asset per URI."""
    df = open_tables(spark, data)[table]
    return dedup.keep_one_per_key(df, key, get_tie_breakers(table, df))


def keep_one_per_shape(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Deduplicate annotations imported under different ids, keeping the lowest id; store and summarize the result."""
    catalogue = open_catalogue(spark, output)
    deduplicated = dedup.deduplicate_with_counts(
        get_current_tables(catalogue, data)["annotations"],
        SHAPE_COLUMNS,
        "annotation_id",
    )
    catalogue.commit(catalogue.replacing(DISTINCT_ANNOTATIONS, deduplicated))
    stored = catalogue.read(DISTINCT_ANNOTATIONS)
    return stored.select(
        "annotation_id", "asset_id", "split_name", "id_count", "row_count"
    )


def merge_duplicate_assets(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Deduplicate assets by URI, keeping the lowest id, and return each annotation's old and new asset_id."""
    catalogue = load_catalogue(spark, data, output, ASSETS, ANNOTATIONS, SPLITS)
    before = catalogue.read(ANNOTATIONS).select(
        "annotation_id", F.col("asset_id").alias("old_asset_id")
    )
    deduplicate_assets_by_uri(catalogue)
    before_and_after = union_all(
        [before, catalogue.read(ANNOTATIONS).select("annotation_id", "asset_id")]
    )
    return before_and_after.groupBy("annotation_id").agg(
        *(F.max(name).alias(name) for name in ("old_asset_id", "asset_id"))
    )


def same_asset_groups(spark: SparkSession, data: Source) -> DataFrame:
    """Group assets that are transitively linked by a shared URI, file content or capture metadata."""
    inputs = open_tables(spark, data)
    return group_duplicate_assets(inputs["assets"], inputs["stored_objects"])
