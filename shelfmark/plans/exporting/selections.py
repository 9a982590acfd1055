"""Export selected annotations together with all the catalogue rows they reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.errors import MissingTable
from shelfmark.functions.nested import dotted
from shelfmark.operators.combining import union_all
from shelfmark.operators.links import (
    ForeignKey,
    explode_references,
    reference_closure,
    semi_extract,
)
from shelfmark.operators.pruning import profile_tables
from shelfmark.plans.common import EXPORT_LINKS, open_catalogue
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.exports import Export
from shelfmark.sources.inputs import Source, Tables, open_tables, create_small_dataframe
from shelfmark.sources.locations import Location
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, TABLES
from shelfmark.sources.workspace import output_folder, stage

EXPORTED_TABLES = (ANNOTATIONS, *(TABLES[link.target] for link in EXPORT_LINKS))
# Selections with at most this many ids are broadcast.
MAX_BROADCAST_IDS = 100_000


def resolve_selection(
    tables: Tables,
    annotation_ids: DataFrame | str | None,
    otherwise: Column | None = None,
) -> DataFrame | Column:
    """Resolve `annotation_ids` (a DataFrame or input table name), falling back to the `otherwise` predicate."""
    if annotation_ids is None:
        return otherwise
    return tables[annotation_ids] if isinstance(annotation_ids, str) else annotation_ids


def get_related_rows(
    tables: Tables,
    selection: DataFrame | Column,
    links: Sequence[ForeignKey] = EXPORT_LINKS,
) -> dict[str, DataFrame]:
    """Return the annotations matching a predicate or annotation_id DataFrame, and all rows they reference."""
    if isinstance(selection, DataFrame):
        matched = semi_extract(
            tables["annotations"],
            _with_join_hint(selection),
            "annotation_id",
            even=True,
        )
        selected = stage(matched, compression="zstd")
    else:
        selected = tables["annotations"].filter(selection)
    return reference_closure("annotations", selected, tables, links, hold=stage)


def prune_export_columns(
    export: Export, related: dict[str, DataFrame], links: Sequence[ForeignKey]
) -> dict[str, DataFrame]:
    """Drop each table's all-null leaf columns and record its profile in the export manifest.

    A table is omitted entirely if every foreign key column that references it is unpopulated.
    """
    profiles = profile_tables(related)
    pruned = {}
    for name, profile in profiles.items():
        incoming_links = [link for link in links if link.target == name]
        if not incoming_links or any(
            link.column in map(dotted, profiles[link.source].filled)
            for link in incoming_links
        ):
            pruned[name] = profile.narrow(related[name])
            export.tables[name] = profile.describe()
    return pruned


def export_annotations(
    tables: Tables,
    selection: DataFrame | Column,
    folder: str | Location,
    links: Sequence[ForeignKey] = EXPORT_LINKS,
) -> Export:
    """Write the selected annotations and their related rows as JSON Lines, overwriting any existing export."""
    export = Export.begin(tables["annotations"].sparkSession, folder)
    export.write_lines(
        prune_export_columns(export, get_related_rows(tables, selection, links), links)
    )
    export.publish()
    return export


def restore(catalogue: Catalogue, folder: str | Location) -> None:
    """Load an export into a catalogue whose target tables are empty. Dropped columns are restored as nulls."""
    non_empty_tables = [
        table.name for table in EXPORTED_TABLES if catalogue.folders(table)
    ]
    if non_empty_tables:
        raise ValueError(
            f"an export is restored into empty tables, but these hold data: {', '.join(non_empty_tables)}"
        )
    export = Export.open(catalogue.spark, folder)
    if ANNOTATIONS.name not in export.tables:
        raise MissingTable(
            f"{export.root.url} has no annotations; of a per-dataset export, name a dataset's folder"
        )
    export.require_complete()
    catalogue.commit(
        *(catalogue.appending(table, export.read(table)) for table in EXPORTED_TABLES)
    )


def export_selection(
    spark: SparkSession,
    data: Source,
    *,
    annotation_ids: DataFrame | str | None = None,
    annotation_type: str = "bbox2d",
    output: str | None = None,
) -> DataFrame:
    """Export selected annotations and related rows as JSON; return each table's row count and exported columns.

    `annotation_ids` is a DataFrame, or the name of an input table, with an annotation_id column.
    If omitted, all annotations of `annotation_type` are selected using a filter instead of a join.
    """
    inputs = open_tables(spark, data)
    selection = resolve_selection(
        inputs, annotation_ids, otherwise=_has_type(annotation_type)
    )
    export = export_annotations(
        inputs, selection, output_folder(spark, output, "export")
    )
    summary_rows = [
        (name, table["row_count"], ",".join(table["kept_columns"]))
        for name, table in export.tables.items()
    ]
    return create_small_dataframe(
        spark, summary_rows, "table_name string, row_count bigint, kept_columns string"
    )


def export_json_rows(
    spark: SparkSession,
    data: Source,
    *,
    annotation_type: str = "seg_poly",
    output: str | None = None,
) -> DataFrame:
    """Export annotations of one type and their related rows, and return the JSON records as written."""
    folder = output_folder(spark, output, "export")
    export = export_annotations(
        open_tables(spark, data), _has_type(annotation_type), folder
    )
    return union_all(
        export.lines(name).select(
            F.lit(name).alias("table_name"),
            F.get_json_object("value", f"$.{TABLES[name].key}").alias("row_key"),
            F.col("value").alias("row_json"),
        )
        for name in export.tables
    )


def export_json_document(
    spark: SparkSession,
    data: Source,
    *,
    annotation_ids: DataFrame | str | None = None,
    annotation_type: str = "multi_label",
    output: str | None = None,
) -> DataFrame:
    """Export one JSON document mapping table names to row arrays; return each table's position and row count."""
    export = Export.begin(spark, output_folder(spark, output, "export"))
    inputs = open_tables(spark, data)
    related = get_related_rows(
        inputs,
        resolve_selection(inputs, annotation_ids, otherwise=_has_type(annotation_type)),
    )
    row_counts = export.write_document(
        prune_export_columns(export, related, EXPORT_LINKS)
    )
    export.publish()
    summary_rows = [
        (name, position, row_count)
        for position, (name, row_count) in enumerate(row_counts.items(), start=1)
    ]
    return create_small_dataframe(
        spark, summary_rows, "table_name string, position int, row_count bigint"
    )


def restore_export(
    spark: SparkSession,
    data: Source,
    *,
    export: str | None = None,
    annotation_type: str = "bbox2d",
    output: str | None = None,
) -> DataFrame:
    """Restore the `export` folder into a new catalogue and return its assets.

    The folder may be a single dataset's folder written by export_per_dataset.
    If omitted, annotations of `annotation_type` are exported first, demonstrating a lossless round trip.
    """
    folder = output_folder(spark, export, "export")
    if export is None:
        export_annotations(open_tables(spark, data), _has_type(annotation_type), folder)
    catalogue = open_catalogue(spark, output)
    restore(catalogue, folder)
    return catalogue.read(ASSETS)


def _with_join_hint(selection: DataFrame) -> DataFrame:
    """Return the selected ids with a broadcast hint up to MAX_BROADCAST_IDS, or a sort-merge hint above that.

    Spark estimates size from the source files. Without a hint, it would shuffle all annotations for a few ids
    filtered from a large table, and broadcast millions of ids projected from a wide table.
    """
    ids = explode_references(selection, "annotation_id", "annotation_id")
    return ids.hint(
        "broadcast"
        if ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
        else "merge"
    )


def _has_type(annotation_type: str) -> Column:
    return F.col("annotation_type") == annotation_type
