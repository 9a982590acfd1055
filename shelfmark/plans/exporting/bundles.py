"""Pack stored files into size-limited zip archives.

Archives are planned from object metadata alone; file contents are only read when an archive is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import (
    extension,
    extract_top_level_folder,
    without_extension,
)
from shelfmark.operators.checks import duplicate_keys
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.links import explode_references
from shelfmark.operators.packing import assign_bins
from shelfmark.operators.skew import join_skewed
from shelfmark.plans.common import EXPORT_LINKS, build_asset_lookup, build_file_lookup
from shelfmark.plans.exporting.selections import (
    prune_export_columns,
    resolve_selection,
    get_related_rows,
)
from shelfmark.session import run_in_parallel
from shelfmark.sources.archives import get_archive_folder, read_archives, write_archives
from shelfmark.sources.exports import Export
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.locations import Location, resolve_location
from shelfmark.sources.workspace import output_folder, stage

MAX_ARCHIVE_BYTES = 1024**3


def join_file_metadata(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Join object metadata on `uri` and add an is_stored flag. The result is staged."""
    file_metadata = build_file_lookup(
        objects, "bucket", "object_name", "size_bytes", "last_modified"
    )
    return stage(
        join_skewed(df, file_metadata, "uri").withColumn(
            "is_stored", F.col("bucket").isNotNull()
        )
    )


def plan_archives(
    entries: DataFrame,
    group_by: str,
    order_by: str,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
    prefix: str = "files",
) -> DataFrame:
    """Assign each stored file an archive_name, filling archives in order of the unique column `order_by`.

    Each archive contains a single group. The plan is deterministic and is returned staged.
    """
    group_col = F.col(group_by)
    slug = F.left(F.regexp_replace(group_col, "[^A-Za-z0-9]+", "_"), F.lit(40))
    group_label = F.coalesce(
        F.concat(slug, F.lit("-"), F.left(F.sha2(group_col, 256), F.lit(20))),
        F.lit("unnamed"),
    )
    archive_name = F.concat(
        F.lit(f"{prefix}-"),
        group_label,
        F.lit("-"),
        F.col("archive_no").cast("string"),
        F.lit(".zip"),
    )
    binned_entries = assign_bins(
        entries, group_by, order_by, "size_bytes", max_archive_bytes, "archive_no"
    )
    return stage(
        binned_entries.withColumn("archive_name", archive_name).drop(
            "bucket", "object_name", "archive_no"
        )
    )


def write_bundle(
    plan: DataFrame,
    missing_files: DataFrame,
    objects: DataFrame,
    parent_folder: Location,
    export: Export,
) -> DataFrame:
    """Write the planned archives to a subfolder of `parent_folder` and read them back.

    Also adds missing_files and archive_entries to the export. The latter includes each asset's full filename.
    """
    archive_folder = get_archive_folder(plan, export.root, parent_folder)
    export.put_archives_in(archive_folder)
    entry_index = plan.select(
        *missing_files.columns,
        *{"filename"}.intersection(plan.columns),
        "archive_name",
        "entry_name",
    )
    written_archives, _ = run_in_parallel(
        export.spark,
        lambda: write_archives(plan, objects, archive_folder),
        lambda: export.write_lines(
            {"archive_entries": entry_index, "missing_files": missing_files}
        ),
    )
    return read_archives(written_archives, archive_folder)


def plan_asset_archives(
    assets: DataFrame,
    objects: DataFrame,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
    prefix: str = "files",
    flat: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return an archive plan based on the assets' original filenames, and the assets whose files are missing.

    With `flat`, entry names contain no slashes, which prevents path traversal on extraction.
    """
    files = join_file_metadata(
        stage(
            build_asset_lookup(assets, "data_name", "filename", "uri"),
            compression="zstd",
        ),
        objects,
    )
    stored_files = (
        files.filter("is_stored")
        .withColumn("wanted_name", _preferred_entry_name())
        .drop("bucket", "object_name")
    )
    plan = plan_archives(
        _with_unique_names(stored_files, flat),
        "data_name",
        "asset_id",
        max_archive_bytes,
        prefix,
    )
    return plan, files.filter("NOT is_stored").select("asset_id", "uri")


def export_annotations_with_files(
    tables: Tables,
    objects: DataFrame,
    selection: DataFrame | Column,
    folder: str | Location,
    archives: str | Location | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Export a selection as JSON and zip its asset files, by default into `archives` next to the JSON.

    Returns asset_id, status ('ok' or 'missing'), wanted_name, entry_name and the content_sha256 read back.
    """
    export = Export.begin(objects.sparkSession, folder)
    related_tables = get_related_rows(tables, selection)
    _, (plan, missing_files) = run_in_parallel(
        export.spark,
        lambda: export.write_lines(
            prune_export_columns(export, related_tables, EXPORT_LINKS)
        ),
        lambda: plan_asset_archives(
            related_tables["assets"], objects, max_archive_bytes
        ),
    )
    unpacked_entries = write_bundle(
        plan,
        missing_files,
        objects,
        resolve_location(export.spark, archives or export.root),
        export,
    )
    export.publish()
    archived_assets = join_unpacked_entries(plan, unpacked_entries).select(
        "asset_id",
        F.lit("ok").alias("status"),
        "wanted_name",
        "entry_name",
        "content_sha256",
    )
    return archived_assets.unionByName(
        missing_files.select("asset_id", F.lit("missing").alias("status")),
        allowMissingColumns=True,
    )


def export_with_files(
    spark: SparkSession,
    data: Source,
    *,
    annotation_ids: DataFrame | str | None = None,
    split_name: str = "val",
    output: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Export annotations as JSON with zip archives of their asset files, and report each file's status.

    Selects `annotation_ids` (see export_selection) if given, otherwise one split. Archives are written next to
    the JSON unless `archives` specifies another folder.
    """
    inputs = open_tables(spark, data)
    selection = resolve_selection(
        inputs, annotation_ids, otherwise=F.col("split_name") == split_name
    )
    folder = output_folder(spark, output, "export")
    return export_annotations_with_files(
        inputs, inputs["stored_objects"], selection, folder, archives
    )


def bundle_assets(
    spark: SparkSession,
    data: Source,
    *,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Zip all asset files by dataset, and list each entry with the checksum read back from its archive.

    Entries are named by asset ID and file extension, so any system can extract them regardless of original filename.
    """
    inputs = open_tables(spark, data)
    objects = inputs["stored_objects"]
    files = join_file_metadata(
        build_asset_lookup(inputs["assets"], "data_name", "filename", "uri"), objects
    )
    file_extension = F.regexp_extract("object_name", r"\.[0-9A-Za-z]{1,16}\z", 0)
    entries = files.filter("is_stored").withColumn(
        "entry_name", F.concat("asset_id", file_extension)
    )
    plan = plan_archives(entries, "data_name", "asset_id", max_archive_bytes)
    export = Export.begin(spark, output_folder(spark, output, "bundle"))
    missing_files = files.filter("NOT is_stored").select("asset_id", "uri")
    unpacked_entries = write_bundle(plan, missing_files, objects, export.root, export)
    export.publish()
    return join_unpacked_entries(plan, unpacked_entries).select(
        "asset_id",
        "data_name",
        "size_bytes",
        "archive_name",
        "entry_name",
        "content_sha256",
    )


def plan_mask_archives(
    annotations: DataFrame, objects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an archive plan for referenced mask files, grouped by top-level folder, and the URIs of missing files."""
    files = join_file_metadata(
        explode_references(annotations, "geometry.file_ref.uri", "uri").distinct(),
        objects,
    )
    path_columns = {
        "folder": extract_top_level_folder("object_name"),
        "entry_name": F.concat_ws("/", "bucket", "object_name"),
    }
    plan = plan_archives(
        files.filter("is_stored").withColumns(path_columns), "folder", "entry_name"
    )
    return plan, files.filter("NOT is_stored").select("uri")


def bundle_masks(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Zip the mask files referenced by annotations, then read them back and count files and bytes per folder.

    To resume after a failure, rerun with the same `output`: completed archives are kept and the rest are written.
    """
    inputs = open_tables(spark, data)
    objects = inputs["stored_objects"]
    plan, missing_files = plan_mask_archives(inputs["annotations"], objects)
    export = Export.begin(spark, output_folder(spark, output, "bundle"))
    unpacked_entries = write_bundle(plan, missing_files, objects, export.root, export)
    export.publish()
    return unpacked_entries.groupBy(
        F.split_part("entry_name", F.lit("/"), F.lit(2)).alias("folder")
    ).agg(
        F.count("*").alias("file_count"), F.sum("content_bytes").alias("content_bytes")
    )


def join_unpacked_entries(plan: DataFrame, unpacked_entries: DataFrame) -> DataFrame:
    """Left-join the unpacked entries to the plan using a sort-merge join.

    Spark underestimates their size by assuming one row per archive, so the hint is needed to prevent a broadcast.
    """
    return plan.join(
        unpacked_entries.hint("merge"), ["archive_name", "entry_name"], "left"
    )


def _preferred_entry_name() -> Column:
    """Return the asset's original filename, or its ID if null, with the stored object's extension."""
    original_name = F.coalesce("filename", F.col("asset_id").cast("string"))
    return F.concat(without_extension(original_name), extension("object_name"))


def _with_unique_names(files: DataFrame, flat: bool) -> DataFrame:
    """Add entry_name: wanted_name if it is valid and unique, otherwise a sanitized version prefixed with `_ID_`.

    The prefix has more leading underscores than any wanted_name, so fallback and preferred names cannot collide.
    """
    preferred_name = F.col("wanted_name")
    max_leading_underscores = (
        files.agg(F.max(F.length(F.regexp_extract(preferred_name, "^_*", 0)))).first()[
            0
        ]
        or 0
    )
    is_valid = (preferred_name != "") & ~(
        F.lit(flat) & (preferred_name.contains("/") | F.col("filename").isNull())
    )
    duplicate_names = stage(duplicate_keys(files.filter(is_valid), "wanted_name"))
    is_unique_and_valid = F.col("row_count").isNull() & is_valid
    sanitized_name = F.translate(preferred_name, "/", "_")
    fallback_name = F.concat(
        F.lit("_" * (max_leading_underscores + 1)),
        F.col("asset_id").cast("string"),
        F.lit("_"),
        sanitized_name,
    )
    entry_name = F.when(is_unique_and_valid, preferred_name).otherwise(fallback_name)
    return stage(
        join_lookup(files, duplicate_names, "wanted_name")
        .withColumn("entry_name", entry_name)
        .drop("row_count")
    )
