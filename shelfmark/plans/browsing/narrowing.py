"""Split a sparse table into one narrow table per record type."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import temp_column_name, quoted
from shelfmark.functions.nested import dotted, leaf_paths
from shelfmark.operators.pruning import profile_groups
from shelfmark.session import map_in_parallel
from shelfmark.sources.exports import Export
from shelfmark.sources.inputs import Source, open_tables, create_small_dataframe
from shelfmark.sources.locations import Location
from shelfmark.sources.workspace import output_folder, release_staged, stage

_TABLE = temp_column_name("table")


def write_narrow_tables(
    df: DataFrame, column: str, folder: str | Location
) -> dict[Any, DataFrame]:
    """Write one Parquet table per value of `column`, dropping each table's all-null leaf fields.

    Returns the tables read back from storage, keyed by value; the manifest maps subfolders to values. The
    input is scanned twice regardless of cardinality: once to profile it and once to partition it.
    """
    spark = df.sparkSession
    export = Export.begin(spark, folder)
    profiles = {
        value: profile
        for value, profile in profile_groups(df, column).items()
        if profile.filled
    }
    table_names = {
        value: f"table_{index}"
        for index, value in enumerate(sorted(profiles, key=repr), start=1)
    }
    partition_exprs = (
        F.when(F.col(column).eqNullSafe(value), name)
        for value, name in table_names.items()
    )
    partitioned_df = stage(
        df.withColumn(_TABLE, F.coalesce(*partition_exprs, F.lit("none"))),
        partition_by=_TABLE,
    )

    def write_table(value: Any) -> DataFrame:
        url = (export.folder / table_names[value]).url
        profiles[value].narrow(
            partitioned_df.filter(F.col(_TABLE) == table_names[value])
        ).write.parquet(url)
        return spark.read.parquet(url)

    narrow_tables = dict(
        zip(table_names, map_in_parallel(spark, write_table, table_names))
    )
    release_staged(partitioned_df)
    for value, name in table_names.items():
        export.tables[name] = {
            "value": None if value is None else str(value),
            **profiles[value].describe(),
        }
    export.publish()
    return narrow_tables


def drop_all_null_columns(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "annotations",
    column: str = "annotation_type",
    output: str | None = None,
) -> DataFrame:
    """Write one table per value of `column` without its all-null leaf fields, and list the remaining fields."""
    df = open_tables(spark, data)[table]
    narrow_tables = write_narrow_tables(
        df, column, output_folder(spark, output, "narrow")
    )
    leaf_fields = [
        (value, dotted(path), position)
        for value, narrow_df in narrow_tables.items()
        for position, path in enumerate(leaf_paths(narrow_df.schema), start=1)
    ]
    group_column_ddl = f"{quoted(column)} {df.schema[column].dataType.simpleString()}"
    return create_small_dataframe(
        spark, leaf_fields, f"{group_column_ddl}, column_path string, position int"
    )
