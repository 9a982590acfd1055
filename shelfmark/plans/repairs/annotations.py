"""Normalize annotation labels and bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import bbox_field
from shelfmark.functions.values import normal_form
from shelfmark.operators.dedup import deduplicate_by_key
from shelfmark.operators.graphs import link_by_shared_value
from shelfmark.operators.skew import join_skewed
from shelfmark.operators.updating import update_from_lookup
from shelfmark.operators.vocabulary import update_list_elements
from shelfmark.plans.common import (
    build_asset_lookup,
    get_current_tables,
    load_catalogue,
)
from shelfmark.plans.repairs.lookups import build_delete_change
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source
from shelfmark.sources.schemas import ANNOTATIONS, CATEGORIES
from shelfmark.sources.workspace import stage

# Maps each field of a relative box to the frame dimension it is a fraction of.
_FRAME_SIDES = {"x": "width", "y": "height", "width": "width", "height": "height"}


def relabel(annotations: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace each id found in `id_mapping` with its `oldest` value, in both category_id and category_ids."""
    annotations = update_list_elements(
        annotations, "category_ids", id_mapping, "category_id", "oldest"
    )
    join_keys = {"category_id": "category_id"}
    assignments = {"category_id": "oldest"}
    return update_from_lookup(
        annotations, id_mapping, join_keys, assignments, check=False
    )


def merge_duplicate_categories(catalogue: Catalogue) -> DataFrame:
    """Merge categories whose names differ only in case or leading/trailing spaces, and relabel their annotations.

    The oldest category is kept. Returns a mapping from each merged category_id to the surviving id, `oldest`.
    """
    normalized = catalogue.read(CATEGORIES).withColumn("name", normal_form("name"))
    id_mapping = stage(
        link_by_shared_value(normalized, "category_id", "name").toDF(
            "category_id", "oldest"
        )
    )
    if not id_mapping.isEmpty():
        catalogue.commit(
            build_delete_change(
                catalogue, CATEGORIES, id_mapping.select("category_id")
            ),
            catalogue.replacing(
                ANNOTATIONS, relabel(catalogue.read(ANNOTATIONS), id_mapping)
            ),
        )
    return id_mapping


def with_pixel_boxes(annotations: DataFrame, assets: DataFrame) -> DataFrame:
    """Convert relative boxes to pixels where the asset's frame size is known. Only relative boxes are joined."""
    frame_sizes = build_asset_lookup(
        assets.filter("width > 0 AND height > 0"), "width", "height"
    )
    scaled_fields = [
        (bbox_field(field) * F.col(dimension)).alias(field)
        for field, dimension in _FRAME_SIDES.items()
    ]
    pixel_geometry = F.col("geometry").withField(
        "bbox2d", F.struct(*scaled_fields, F.lit("pixel").alias("coord_sys"))
    )
    is_relative = bbox_field("coord_sys").eqNullSafe("relative")
    converted = (
        join_skewed(annotations.filter(is_relative), frame_sizes, "asset_id")
        .withColumn(
            "geometry",
            F.when(F.col("width").isNotNull(), pixel_geometry).otherwise(
                F.col("geometry")
            ),
        )
        .drop("width", "height")
    )
    return annotations.filter(~is_relative).unionByName(converted)


def unify_categories(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Deduplicate categories by name, keeping the oldest id, and return every annotation's updated labels."""
    catalogue = load_catalogue(spark, data, output, CATEGORIES, ANNOTATIONS)
    label_columns = ("category_id", "category_ids")
    before = catalogue.read(ANNOTATIONS).select(
        "annotation_id", *label_columns, F.struct(*label_columns).alias("old")
    )
    after = relabel(before, merge_duplicate_categories(catalogue))
    return after.select(
        "annotation_id",
        *label_columns,
        (F.struct(*label_columns) != F.col("old")).alias("changed"),
    ).distinct()


def boxes_to_pixels(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Convert stored relative boxes to pixel coordinates using their asset's frame size, and return all boxes."""
    catalogue = load_catalogue(spark, data, output, ANNOTATIONS)
    assets = get_current_tables(catalogue, data)["assets"]
    relative_boxes = catalogue.read(ANNOTATIONS).filter(
        bbox_field("coord_sys") == "relative"
    )
    catalogue.commit(
        catalogue.rewriting(
            ANNOTATIONS, relative_boxes, lambda df: with_pixel_boxes(df, assets)
        )
    )

    stored = catalogue.read(ANNOTATIONS).filter(F.col("geometry.bbox2d").isNotNull())
    boxes = deduplicate_by_key(
        stored.select("annotation_id", "geometry.bbox2d.*"), "annotation_id"
    )
    relative_box_ids = (
        relative_boxes.select("annotation_id")
        .distinct()
        .withColumn("was_relative", F.lit(True))
    )
    is_converted = F.col("was_relative").isNotNull() & F.col("coord_sys").eqNullSafe(
        "pixel"
    )
    return (
        boxes.join(relative_box_ids, "annotation_id", "left")
        .withColumn("converted", is_converted)
        .drop("was_relative")
    )
