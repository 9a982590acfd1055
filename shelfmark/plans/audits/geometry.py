"""Check that annotation geometries are valid and fit their asset's dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import bbox_field, box_has_area
from shelfmark.functions.values import is_finite, list_length
from shelfmark.operators.skew import join_skewed
from shelfmark.plans.common import build_asset_lookup
from shelfmark.sources.inputs import Source, open_tables

# How far a bounding box may extend beyond the frame, to allow for rounding error.
FRAME_TOLERANCE = 0.000001


def find_geometry_problems(annotations: DataFrame, assets: DataFrame) -> DataFrame:
    """Validate each non-null geometry field and return one row per annotation_id and `problem`.

    Shapes are reduced to a few scalar columns before the join to avoid shuffling their point arrays.
    """
    is_valid_box = F.coalesce(
        is_finite(bbox_field("x")) & is_finite(bbox_field("y")) & box_has_area(),
        F.lit(False),
    )
    shape_checks = _shape_checks(is_valid_box)
    shape_summaries = annotations.select(
        "annotation_id",
        "asset_id",
        *(condition.alias(problem) for problem, condition in shape_checks.items()),
        F.when(is_valid_box, bbox_field("coord_sys")).alias("coord_sys"),
        F.least(bbox_field("x"), bbox_field("y")).alias("start"),
        (bbox_field("x") + bbox_field("width")).alias("right"),
        (bbox_field("y") + bbox_field("height")).alias("bottom"),
        F.col("geometry.file_ref.width").alias("mask_width"),
        F.col("geometry.file_ref.height").alias("mask_height"),
    )
    width = F.col("width")
    height = F.col("height")
    coord_sys = F.col("coord_sys")
    checks = {
        **{problem: F.col(problem) for problem in shape_checks},
        "box_outside": (
            (coord_sys == "relative") & _is_out_of_bounds(F.lit(1), F.lit(1))
        )
        | (
            (coord_sys == "pixel")
            & (width > 0)
            & (height > 0)
            & _is_out_of_bounds(width, height)
        ),
        "mask_size": (F.col("mask_width") != width) | (F.col("mask_height") != height),
    }
    failed_check = F.explode(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    joined = join_skewed(
        shape_summaries, build_asset_lookup(assets, "width", "height"), "asset_id"
    )
    return (
        joined.select("annotation_id", failed_check.alias("problem"))
        .filter("problem IS NOT NULL")
        .distinct()
    )


def geometry_audit(spark: SparkSession, data: Source) -> DataFrame:
    """List the annotations whose geometry is invalid or doesn't fit their asset's dimensions."""
    inputs = open_tables(spark, data)
    return find_geometry_problems(inputs["annotations"], inputs["assets"])


def _shape_checks(is_valid_box: Column) -> dict[str, Column]:
    def has_field(field: str) -> Column:
        return F.col(f"geometry.{field}").isNotNull()

    def field_length(field: str) -> Column:
        return list_length(f"geometry.{field}")

    expected_length = 3 * F.col("geometry.keypoints.num_joints").cast("bigint")
    return {
        "bad_box": has_field("bbox2d") & ~is_valid_box,
        "bad_cuboid": has_field("bbox3d")
        & ((field_length("bbox3d.center") != 3) | (field_length("bbox3d.size") != 3)),
        "short_polygon": has_field("polygon") & (field_length("polygon.points") < 3),
        "bad_joints": has_field("keypoints")
        & ~expected_length.eqNullSafe(field_length("keypoints.points")),
    }


def _is_out_of_bounds(width: Column, height: Column) -> Column:
    exceeds_frame = (F.col("right") > width + FRAME_TOLERANCE) | (
        F.col("bottom") > height + FRAME_TOLERANCE
    )
    return (F.col("start") < 0) | exceeds_frame
