"""Export a selection in one call: a single JSON document of all related rows, plus zip archives of the files."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.combining import union_all
from shelfmark.operators.vocabulary import flag_unknown
from shelfmark.plans.common import EXPORT_LINKS
from shelfmark.plans.exporting.bundles import (
    join_unpacked_entries,
    write_bundle,
    plan_asset_archives,
)
from shelfmark.plans.exporting.selections import (
    prune_export_columns,
    resolve_selection,
    get_related_rows,
)
from shelfmark.session import run_in_parallel
from shelfmark.sources.exports import Export
from shelfmark.sources.inputs import Source, Tables, open_tables, create_small_dataframe
from shelfmark.sources.locations import Location, resolve_location
from shelfmark.sources.schemas import TABLES
from shelfmark.sources.workspace import scratch_folder

logger = logging.getLogger(__name__)

_ZIPPED_ASSETS_SCHEMA = "asset_id bigint, entry_name string, content_sha256 string"


def export_delivery(
    tables: Tables,
    selection: DataFrame | Column,
    document_path: str | Location,
    include_files: bool = True,
    archives: str | Location | None = None,
) -> DataFrame:
    """Write the selected annotations and their related rows as one JSON document, overwriting any previous delivery.

    With `include_files`, asset files are zipped into the `archives` folder. For a document `NAME.json`, the folder
    defaults to `NAME_files` and archive names are prefixed with NAME. Assets whose file is missing are listed in
    the delivery's `missing_files`. Reads the output back and returns table_name, row_key and the number of copies
    for each distinct record, plus entry_name and content_sha256 for zipped assets.
    """
    spark = tables["annotations"].sparkSession
    export = Export.begin(spark, document_path)
    related_tables = get_related_rows(tables, selection)
    pruned_tables = prune_export_columns(export, related_tables, EXPORT_LINKS)
    stem = posixpath.splitext(export.root.url)[0]

    def zip_files() -> DataFrame:
        objects = tables["stored_objects"]
        plan, missing_files = plan_asset_archives(
            related_tables["assets"],
            objects,
            prefix=posixpath.basename(stem),
            flat=True,
        )
        if missing_count := missing_files.count():
            logger.warning(
                "%d assets have no file; see missing_files in %s",
                missing_count,
                export.folder.url,
            )
        unpacked_entries = write_bundle(
            plan,
            missing_files,
            objects,
            resolve_location(spark, archives or f"{stem}_files"),
            export,
        )
        return join_unpacked_entries(plan, unpacked_entries)

    _, zipped_assets = run_in_parallel(
        spark,
        lambda: export.write_document(pruned_tables),
        (
            zip_files
            if include_files
            else lambda: create_small_dataframe(spark, [], _ZIPPED_ASSETS_SCHEMA)
        ),
    )
    export.publish()

    record_keys = union_all(
        export.document_records(name).select(
            F.lit(name).alias("table_name"),
            F.get_json_object("value", f"$.{TABLES[name].key}").alias("row_key"),
        )
        for name in pruned_tables
    )
    archive_entries = zipped_assets.selectExpr(
        "'assets' AS table_name",
        "string(asset_id) AS row_key",
        "entry_name",
        "content_sha256",
    )
    record_counts = record_keys.groupBy("table_name", "row_key").agg(
        F.count("*").alias("copies")
    )
    # Only assets have archive entries, so the other records (the majority) bypass the join and its shuffle.
    asset_counts = record_counts.filter("table_name = 'assets'")
    other_counts = record_counts.filter("table_name != 'assets'")
    return union_all(
        [
            asset_counts.join(archive_entries, ["table_name", "row_key"], "left"),
            other_counts,
        ]
    )


def deliver_selection(
    spark: SparkSession,
    data: Source,
    *,
    annotation_ids: DataFrame | str | None = None,
    domain: str = "traffic",
    without_files: bool = False,
    output: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Export annotations as one JSON document at `output`, zip their files next to it, and list the exported records.

    Selects `annotation_ids` (see export_selection) if given, otherwise the annotations whose category is in `domain`.
    """
    inputs = open_tables(spark, data)
    selection = (
        _select_ids_in_domain(inputs, domain)
        if annotation_ids is None
        else resolve_selection(inputs, annotation_ids)
    )
    document_path = output or scratch_folder(spark, "delivery") / "selection.json"
    return export_delivery(
        inputs, selection, document_path, not without_files, archives
    )


def _select_ids_in_domain(tables: Tables, domain: str) -> DataFrame:
    labels = tables["annotations"].select("annotation_id", "category_id").dropna()
    domain_categories = tables["categories"].filter(F.col("domain") == domain)
    return flag_unknown(
        labels, "category_id", domain_categories, "category_id", "is_other"
    ).filter("NOT is_other")
