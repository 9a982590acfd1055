"""Aggregate column values into lists by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import Names
from shelfmark.operators import collecting
from shelfmark.sources.inputs import Source, open_tables


def group_collect(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "annotations",
    group_by: Names = "asset_id",
    column: str = "category_id",
) -> DataFrame:
    """Collect a column into one list per group, with its length. Defaults to category IDs per asset."""
    return collecting.group_collect(open_tables(spark, data)[table], group_by, column)


def group_collect_chunked(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "annotations",
    group_by: Names = "split_name",
    column: str = "annotation_id",
    chunk_size: int = 1_000,
) -> DataFrame:
    """Collect each group's distinct values into sorted, size-limited chunks. Defaults to annotation IDs per split."""
    chunks = collecting.group_collect_chunked(
        open_tables(spark, data)[table], group_by, column, chunk_size
    )
    return chunks.withColumnRenamed(column, f"{column}s")
