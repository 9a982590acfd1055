"""Check key columns for duplicates, nulls and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names
from shelfmark.operators import checks
from shelfmark.operators.combining import union_all
from shelfmark.operators.gaps import find_gaps
from shelfmark.operators.links import ForeignKey
from shelfmark.operators.updating import find_ambiguous_keys
from shelfmark.plans.common import (
    count_annotations,
    group_columns_by_table,
    prepend_literal_columns,
)
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import CATALOGUE_TABLES

CANDIDATE_KEYS = (
    "annotations.annotation_id",
    "assets.asset_id",
    "assets.uri",
    "assets.data_name,filename",
    "categories.category_id",
    "categories.name",
    "dataset_info.data_name",
    "splits.dataset_id,split_name",
    "stored_objects.bucket,object_name",
    "table_snapshots.snapshot_id",
)
JOIN_COLUMNS = (
    "annotations.annotation_id",
    "annotations.asset_id",
    "annotations.category_id",
    "annotations.geometry.bbox2d.x",
    "assets.asset_id",
    "assets.data_name",
    "assets.uri",
    "assets.sensor_id",
    "dataset_info.dataset_id",
    "dataset_info.license_id",
    "splits.dataset_id",
    "splits.asset_ids",
)
ID_COLUMNS = (
    "assets.asset_id",
    "annotations.asset_id",
    "branch_edits.asset_id",
    "categories.category_id",
    "dataset_info.dataset_id",
    "sensors.sensor_id",
    "licenses.license_id",
    "table_snapshots.snapshot_id",
)
# For each foreign key, `source` is the table to update and `target` is the lookup table.
PLANNED_UPDATES = (
    ForeignKey("annotations", "asset_id", "assets", "asset_id"),
    ForeignKey("assets", "data_name", "dataset_info", "data_name"),
    ForeignKey("import_user", "username", "annotate_user", "username"),
)


def has_duplicates(
    spark: SparkSession, data: Source, *, keys: Names = CANDIDATE_KEYS
) -> DataFrame:
    """Report whether each key, given as table.column or table.column,column, has duplicate values."""
    inputs = open_tables(spark, data)
    return union_all(
        prepend_literal_columns(
            checks.has_duplicates(inputs[table], key.split(",")),
            table_name=table,
            key_columns=key,
        )
        for table, table_keys in group_columns_by_table(keys).items()
        for key in table_keys
    )


def duplicate_keys(
    spark: SparkSession, data: Source, *, key: str | None = None
) -> DataFrame:
    """List the duplicate values of a key, given as table.column or table.column,column.

    Defaults to filenames within a dataset, with counts that distinguish duplicate rows from distinct assets.
    """
    if key is not None:
        [(table, [columns])] = group_columns_by_table(key).items()
        return checks.duplicate_keys(
            open_tables(spark, data)[table], columns.split(",")
        )
    asset_counts = (
        open_tables(spark, data)["assets"]
        .groupBy("data_name", "filename", "uri", "asset_id")
        .count()
    )
    filename_counts = asset_counts.groupBy("data_name", "filename").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("asset_count"),
        F.count_distinct("uri").alias("uri_count"),
    )
    return filename_counts.filter(F.col("row_count") > 1)


def has_null(
    spark: SparkSession, data: Source, *, columns: Names = JOIN_COLUMNS
) -> DataFrame:
    """Report whether each table.column, by default the key and join columns, contains nulls."""
    inputs = open_tables(spark, data)
    return union_all(
        prepend_literal_columns(checks.has_null(inputs[table], paths), table_name=table)
        for table, paths in group_columns_by_table(columns).items()
    )


def null_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Count the nulls in every column and nested field of the nine catalogue tables."""
    inputs = open_tables(spark, data)
    table_names = [table.name for table in CATALOGUE_TABLES]
    return union_all(
        prepend_literal_columns(checks.null_counts(inputs[name]), table_name=name)
        for name in table_names
    )


def column_max(
    spark: SparkSession, data: Source, *, columns: Names = ID_COLUMNS
) -> DataFrame:
    """Find the maximum id in each table.column, and the next id an import would assign."""
    inputs = open_tables(spark, data)
    return union_all(
        prepend_literal_columns(
            checks.column_max(inputs[table], column),
            table_name=table,
            column_name=column,
        )
        for table, table_columns in group_columns_by_table(columns).items()
        for column in table_columns
    )


def lookup_cardinality_check(spark: SparkSession, data: Source) -> DataFrame:
    """List the join keys that would fail a lookup update because a target row matches multiple lookup rows."""
    inputs = open_tables(spark, data)
    return union_all(
        find_ambiguous_keys(
            inputs[fk.source], inputs[fk.target], {fk.column: fk.key}
        ).select(
            F.lit(fk.source).alias("target_table"),
            F.col(fk.column).cast("string").alias("key_value"),
            "lookup_rows",
            "target_rows",
        )
        for fk in PLANNED_UPDATES
    )


def asset_id_gaps(spark: SparkSession, data: Source) -> DataFrame:
    """List the gaps in the asset id sequence, with the number of annotations that reference ids in each gap."""
    inputs = open_tables(spark, data)
    annotation_counts = count_annotations(inputs["annotations"], "asset_id")
    return find_gaps(
        inputs["assets"], annotation_counts, "asset_id", "annotation_count"
    )
