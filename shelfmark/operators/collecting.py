"""Collect a column into sorted arrays per group. Null keys form their own group; null values are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list, temp_column_name
from shelfmark.operators.numbering import running_total
from shelfmark.operators.paging import block_number

_VALUE = temp_column_name("value")
_PART = temp_column_name("part")
_PARTS = temp_column_name("parts")
_TIMES = temp_column_name("times")
_BLOCK = temp_column_name("block")
_POSITION = temp_column_name("position")

_ID_BLOCK_BITS = 14


def group_collect(df: DataFrame, group_by: Names, column: str) -> DataFrame:
    """Return one row per group with `column` as an ascending array of values, including duplicates, and `count`.

    Values are counted before the shuffle and expanded afterwards, so only distinct values are shuffled regardless
    of group size. The resulting array must still fit in a single row; `group_collect_chunked` has no such
    limit.
    """
    group_by = as_list(group_by)
    value_counts = df.groupBy(*group_by, F.col(column).alias(_VALUE)).agg(
        F.count(column).alias(_TIMES)
    )
    runs = F.sort_array(F.collect_list(F.struct(_VALUE, _TIMES)))
    grouped = value_counts.groupBy(*group_by).agg(
        runs.alias(_PARTS), F.sum(_TIMES).alias("count")
    )
    expanded_runs = F.transform(
        _PARTS, lambda run: F.array_repeat(run[_VALUE], run[_TIMES].cast("int"))
    )
    return grouped.select(*group_by, F.flatten(expanded_runs).alias(column), "count")


def group_collect_ids(df: DataFrame, group_by: Names, column: str) -> DataFrame:
    """Return one row per non-empty group with the distinct integers in `column` as an ascending array, and `count`.

    Contiguous id ranges are deduplicated and sorted in parallel, so the final aggregation for each group only
    concatenates the sorted blocks.
    """
    group_by = as_list(group_by)
    blocks = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_by, F.shiftright(column, _ID_BLOCK_BITS).alias(_BLOCK))
        .agg(F.sort_array(F.collect_set(column)).alias(_PART))
    )
    sorted_ids = F.flatten(F.sort_array(F.collect_list(_PART)))
    return (
        blocks.groupBy(*group_by)
        .agg(sorted_ids.alias(column))
        .withColumn("count", F.size(column))
    )


def group_collect_chunked(
    df: DataFrame,
    group_by: Names,
    column: str,
    chunk_size: int,
    *,
    distinct: bool = True,
) -> DataFrame:
    """Split each group's ascending values into arrays of up to `chunk_size`, with 1-based `chunk_no` and `count`.

    No task holds more than one range partition of a group, so groups can be arbitrarily large.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be 1 or more, not {chunk_size}")
    group_by = as_list(group_by)
    non_null_df = df.select(*group_by, F.col(column).alias(_VALUE)).filter(
        F.col(_VALUE).isNotNull()
    )
    values_df, sample_source = (
        (non_null_df.distinct(), non_null_df) if distinct else (non_null_df, None)
    )
    return (
        running_total(values_df, F.lit(1), _POSITION, group_by, _VALUE, sample_source)
        .groupBy(*group_by, block_number(_POSITION, chunk_size).alias("chunk_no"))
        .agg(
            F.sort_array(F.collect_list(_VALUE)).alias(column),
            F.count("*").cast("int").alias("count"),
        )
    )
