"""Import categories and annotations from uploaded label files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import pixel_box_geometry
from shelfmark.functions.columns import first_matching_rule
from shelfmark.functions.values import name_based_uuid, normal_form
from shelfmark.operators.checks import get_max_id
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.numbering import assign_dense_ids
from shelfmark.plans.common import get_current_tables, open_catalogue, load_catalogue
from shelfmark.session import run_in_parallel
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.label_files import read_label_lines
from shelfmark.sources.schemas import ANNOTATIONS, CATEGORIES, Table
from shelfmark.sources.workspace import stage

STATUS_OK = "ok"

# Tracking tables for rejected label lines and for lines imported as annotations.
QUARANTINED_LINES = Table(
    "quarantined_label_lines",
    "file_path string, line_no int, text string, status string",
)
IMPORTED_LINES = Table("imported_label_lines", QUARANTINED_LINES.ddl)


def build_category_lookup(categories: DataFrame) -> DataFrame:
    """Map each normalized category `name` to its lowest (oldest) category_id."""
    normalized = categories.select(
        normal_form("name").alias("name"), "category_id"
    ).filter(F.col("name").isNotNull())
    return normalized.groupBy("name").agg(F.min("category_id").alias("category_id"))


def append_new_categories(catalogue: Catalogue, lines: DataFrame) -> DataFrame:
    """Append a category for each label missing from the catalogue; return name, category_id and line_count."""
    categories = catalogue.read(CATEGORIES)
    variant_counts = (
        lines.groupBy("label")
        .count()
        .select(normal_form("label").alias("name"), "count")
    )
    label_counts = (
        variant_counts.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.sum("count").alias("line_count"))
    )
    unmatched_labels = stage(
        label_counts.join(build_category_lookup(categories), "name", "left_anti")
    )
    new_categories = assign_dense_ids(
        unmatched_labels, get_max_id(categories, "category_id"), "name", "category_id"
    )
    catalogue.commit(
        catalogue.appending(CATEGORIES, CATEGORIES.complete(new_categories))
    )
    return new_categories.select("name", "category_id", "line_count")


def resolve_label_lines(
    lines: DataFrame,
    assets: DataFrame,
    categories: DataFrame,
    *,
    require_label: bool = True,
) -> DataFrame:
    """Add a validation `status` to each label line, plus asset_id and category_id if 'ok'. The result is staged.

    If `require_label` is False, a line with an unknown label is valid and has a null category_id.
    """
    asset_lookup = (
        assets.filter(F.col("uri").isNotNull())
        .groupBy("uri")
        .agg(F.min("asset_id").alias("asset_id"))
    )
    # Malformed lines have null join keys. Salt them to avoid skew; the status check discards any accidental match.
    salt_key = F.when(
        ~F.col("is_well_formed"), F.concat_ws(":", "file_path", "line_no")
    )
    with_join_keys = lines.withColumns(
        {
            "name": F.coalesce(salt_key, normal_form("label")),
            "uri": F.coalesce(salt_key, "uri"),
        }
    )
    with_category = join_lookup(
        with_join_keys, build_category_lookup(categories), "name"
    )
    rules = {
        "malformed": ~F.col("is_well_formed"),
        "unknown_file": F.col("asset_id").isNull(),
    }
    if require_label:
        rules["unknown_label"] = F.col("category_id").isNull()
    validated = join_lookup(with_category, asset_lookup, "uri").withColumn(
        "status", first_matching_rule(rules, STATUS_OK)
    )
    id_columns = {
        name: F.when(F.col("status") == STATUS_OK, F.col(name))
        for name in ("asset_id", "category_id")
    }
    return stage(validated.withColumns(id_columns).drop("uri", "label", "name"))


def build_annotations(resolved_lines: DataFrame) -> DataFrame:
    """Build a bounding box annotation in pixel coordinates, with a new UUID, for each valid line."""
    import_id = F.lit(uuid.uuid4().hex)
    boxes = resolved_lines.filter(F.col("status") == STATUS_OK).select(
        name_based_uuid(import_id, F.col("file_path"), F.col("line_no")).alias(
            "annotation_id"
        ),
        F.when(F.col("split") == "", "undef")
        .otherwise(F.col("split"))
        .alias("split_name"),
        "asset_id",
        F.lit("bbox2d").alias("annotation_type"),
        "category_id",
        pixel_box_geometry().alias("geometry"),
    )
    return ANNOTATIONS.complete(boxes)


def filter_unprocessed_lines(
    catalogue: Catalogue, resolved_lines: DataFrame
) -> DataFrame:
    """Exclude lines that were already imported, or already quarantined with the same status."""
    line_keys = ["file_path", "line_no", "text"]
    for table, join_keys in (
        (IMPORTED_LINES, line_keys),
        (QUARANTINED_LINES, [*line_keys, "status"]),
    ):
        if catalogue.folders(table):
            resolved_lines = resolved_lines.join(
                catalogue.read(table), join_keys, "left_anti"
            )
    return resolved_lines


def build_line_tracking_changes(
    catalogue: Catalogue, resolved_lines: DataFrame
) -> list[Change]:
    """Build the changes that record valid lines as imported and quarantine the rest with their text and status."""
    is_valid = F.col("status") == STATUS_OK
    return [
        catalogue.appending(
            IMPORTED_LINES, IMPORTED_LINES.complete(resolved_lines.filter(is_valid))
        ),
        catalogue.appending(
            QUARANTINED_LINES,
            QUARANTINED_LINES.complete(resolved_lines.filter(~is_valid)),
        ),
    ]


def import_categories(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Append a category for each unknown label in the label files, and return the new categories."""
    lines = read_label_lines(open_tables(spark, data)["stored_objects"])
    return append_new_categories(load_catalogue(spark, data, output, CATEGORIES), lines)


def import_annotations(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Append a bounding box annotation per valid label line, quarantine the rest, and return every line's status.

    A rerun on the same catalogue appends only lines that are new, or whose file or label has since been registered.
    """
    lines = read_label_lines(open_tables(spark, data)["stored_objects"])
    tables = get_current_tables(open_catalogue(spark, output), data)
    catalogue, resolved_lines = run_in_parallel(
        spark,
        lambda: load_catalogue(spark, data, output, ANNOTATIONS),
        lambda: resolve_label_lines(lines, tables["assets"], tables["categories"]),
    )
    new_lines = filter_unprocessed_lines(catalogue, resolved_lines)
    catalogue.commit(
        catalogue.appending(ANNOTATIONS, build_annotations(new_lines)),
        *build_line_tracking_changes(catalogue, new_lines),
    )
    return resolved_lines.select(
        "file_path", "line_no", "status", "asset_id", "category_id"
    )
