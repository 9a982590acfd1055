"""Low-cost approximate statistics for the large tables, each computed in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import bbox_field, box_has_area
from shelfmark.operators.combining import union_all
from shelfmark.operators.sketches import (
    estimate_distinct_counts,
    find_heavy_hitters,
    estimate_percentiles,
)
from shelfmark.plans.common import prepend_literal_columns
from shelfmark.sources.inputs import Source, open_tables

KEY_COLUMNS = {
    "annotations": ("annotation_id", "asset_id", "category_id"),
    "assets": ("asset_id", "uri", "filename"),
    "stored_objects": ("object_name", "content"),
}
AREA_PERCENTS = (10, 50, 90, 99)


def approx_distinct_keys(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate the cardinality of the large tables' key columns, as an indicator of duplication."""
    inputs = open_tables(spark, data)
    return union_all(
        prepend_literal_columns(
            estimate_distinct_counts(inputs[table], columns), table_name=table
        )
        for table, columns in KEY_COLUMNS.items()
    )


def approx_size_quantiles(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate percentiles of bounding box area, in pixels, for each category."""
    annotations = open_tables(spark, data)["annotations"]
    boxes = annotations.filter(
        F.col("category_id").isNotNull()
        & (bbox_field("coord_sys") == "pixel")
        & box_has_area()
    )
    areas = boxes.select(
        "category_id", (bbox_field("width") * bbox_field("height")).alias("area")
    )
    return estimate_percentiles(
        areas, "category_id", "area", AREA_PERCENTS
    ).withColumnRenamed("count", "box_count")


def approx_heavy_keys(
    spark: SparkSession, data: Source, *, share: float = 0.01
) -> DataFrame:
    """Find hot keys: assets and categories whose large share of the annotations would produce oversized lists."""
    return find_heavy_hitters(
        open_tables(spark, data)["annotations"], ["asset_id", "category_id"], share
    )
