"""Column expressions for annotation labels, splits and geometry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.values import is_finite_positive

# Maps each annotation_type to the `geometry` field it populates.
GEOMETRY_MEMBERS = {
    "bbox2d": "bbox2d",
    "seg_mask": "file_ref",
    "bbox3d": "bbox3d",
    "seg_poly": "polygon",
    "keypoints": "keypoints",
}
ANNOTATION_TYPES = (*GEOMETRY_MEMBERS, "multi_label")

BOX_NUMBERS = ("x", "y", "width", "height")

# Split names used by the splits table. Annotations use "val" instead of "valid".
SPLIT_NAMES = ("train", "valid", "test")


def label_ids() -> Column:
    """Return the distinct non-null ids across category_id and category_ids."""
    all_ids = F.concat(F.array("category_id"), F.coalesce("category_ids", F.array()))
    return F.array_except(all_ids, F.array(F.lit(None)))


def is_unlabelled() -> Column:
    return F.col("category_id").isNull() & F.array_max("category_ids").isNull()


def listed_split(split_name: Column) -> Column:
    """Map a split name to the form used by the splits table. Returns null for unknown splits."""
    return F.when(split_name == "val", "valid").when(
        split_name.isin(*SPLIT_NAMES), split_name
    )


def annotated_split(split_name: Column) -> Column:
    """Map a split name to the form used by annotations."""
    return F.when(split_name == "valid", "val").otherwise(split_name)


def bbox_field(field: str) -> Column:
    return F.col(f"geometry.bbox2d.{field}")


def box_has_area() -> Column:
    return is_finite_positive(bbox_field("width")) & is_finite_positive(
        bbox_field("height")
    )


def pixel_box_geometry() -> Column:
    """Build a geometry struct with only bbox2d set, from the x, y, width and height columns (in pixels)."""
    fields = dict.fromkeys(GEOMETRY_MEMBERS.values(), F.lit(None))
    fields["bbox2d"] = F.struct(*BOX_NUMBERS, F.lit("pixel").alias("coord_sys"))
    return F.struct(*(value.alias(name) for name, value in fields.items()))
