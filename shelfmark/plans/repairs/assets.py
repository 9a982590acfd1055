"""Repair asset ids and URIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import (
    build_object_uri,
    is_address,
    extract_object_name,
)
from shelfmark.functions.columns import first_matching_rule
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.numbering import assign_dense_ids
from shelfmark.operators.skew import join_skewed
from shelfmark.operators.vocabulary import update_list_elements
from shelfmark.plans.common import build_asset_lookup, build_file_lookup, load_catalogue
from shelfmark.plans.repairs.lookups import build_update_change
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, SPLITS
from shelfmark.sources.workspace import stage


def compact_asset_ids(catalogue: Catalogue) -> DataFrame:
    """Renumber assets from 0 in id order and update annotations and splits; return asset_id and new_id.

    Dangling references are set to null so that they can't accidentally match a renumbered asset.
    """
    assets = catalogue.read(ASSETS)
    id_mapping = stage(
        assign_dense_ids(
            build_asset_lookup(assets), -1, "asset_id", "new_id", sample_from=assets
        )
    )

    def apply_new_ids(joined: DataFrame) -> DataFrame:
        return joined.withColumn("asset_id", F.col("new_id")).drop("new_id")

    splits = catalogue.read(SPLITS)
    splits = update_list_elements(
        splits, "asset_ids", id_mapping, "asset_id", "new_id", keep_unmatched=False
    )
    catalogue.commit(
        catalogue.replacing(
            ASSETS, apply_new_ids(join_lookup(assets, id_mapping, "asset_id"))
        ),
        catalogue.replacing(
            ANNOTATIONS,
            apply_new_ids(
                join_skewed(catalogue.read(ANNOTATIONS), id_mapping, "asset_id")
            ),
        ),
        catalogue.replacing(SPLITS, splits),
    )
    return id_mapping


def find_moved_files(assets: DataFrame, objects: DataFrame) -> DataFrame:
    """Return a `status` for each valid URI with no object, plus new_uri if exactly one other bucket has that name."""
    uris = assets.filter(is_address("uri")).select("uri").distinct()
    missing = uris.join(build_file_lookup(objects), "uri", "left_anti").withColumn(
        "object_name", extract_object_name("uri")
    )
    object_locations = objects.groupBy("object_name").agg(
        F.count("*").alias("buckets"), F.min("bucket").alias("bucket")
    )
    bucket_count = F.col("buckets")
    return join_lookup(missing, object_locations, "object_name").select(
        "uri",
        first_matching_rule(
            {"relinked": bucket_count == 1, "ambiguous": bucket_count > 1}, "lost"
        ).alias("status"),
        F.when(bucket_count == 1, build_object_uri()).alias("new_uri"),
    )


def relink(catalogue: Catalogue, objects: DataFrame) -> DataFrame:
    """Update the URIs of assets whose file has moved, and return the result of `find_moved_files`."""
    missing_files = stage(find_moved_files(catalogue.read(ASSETS), objects))
    moved_files = missing_files.filter(F.col("new_uri").isNotNull())
    catalogue.commit(
        build_update_change(
            catalogue, ASSETS, moved_files, {"uri": "uri"}, {"uri": "new_uri"}
        )
    )
    return missing_files


def renumber_assets(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Make asset ids contiguous, and count the references to each asset in the updated tables."""
    catalogue = load_catalogue(spark, data, output, ASSETS, ANNOTATIONS, SPLITS)
    id_mapping = compact_asset_ids(catalogue).selectExpr(
        "asset_id AS old_asset_id", "new_id AS asset_id"
    )
    annotation_counts = (
        catalogue.read(ANNOTATIONS)
        .groupBy("asset_id")
        .agg(F.count("*").alias("annotation_rows"))
    )
    split_entries = catalogue.read(SPLITS).select(
        F.explode("asset_ids").alias("asset_id")
    )
    split_counts = split_entries.groupBy("asset_id").agg(
        F.count("*").alias("split_entries")
    )
    reference_counts = id_mapping.join(annotation_counts, "asset_id", "left").join(
        split_counts, "asset_id", "left"
    )
    return reference_counts.select(
        "old_asset_id", "asset_id", "annotation_rows", "split_entries"
    ).fillna(0)


def relink_moved_files(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Repair the URIs of assets whose file moved to another bucket, and return each asset's status and URI."""
    catalogue = load_catalogue(spark, data, output, ASSETS)
    before = catalogue.read(ASSETS).select("asset_id", "uri")
    missing_files = relink(catalogue, open_tables(spark, data)["stored_objects"])
    status = F.coalesce("status", F.when(is_address("uri"), "ok").otherwise("bad_uri"))
    statuses = (
        join_skewed(before, missing_files, "uri")
        .select("asset_id", status.alias("status"))
        .distinct()
    )
    return statuses.join(build_asset_lookup(catalogue.read(ASSETS), "uri"), "asset_id")
