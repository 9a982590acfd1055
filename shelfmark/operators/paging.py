"""Offset and keyset pagination. Ordering is ascending with nulls first; pages and positions are 1-based.

`order_by` should end with a unique key, or the order of tied rows may differ between calls.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list, temp_column_name, quoted
from shelfmark.operators.numbering import assign_dense_ids, global_row_number
from shelfmark.operators.ranges import assign_ranges

# Maximum row count for a top-N query, where each task keeps its first N rows and a single task merges them.
SHALLOW_ROWS = 1_000

_POSITION = temp_column_name("position")


def read_page(df: DataFrame, page: int, page_size: int, order_by: Names) -> DataFrame:
    """Return one page, with each row's global `position` as the first column.

    Deep pages avoid a full table sort: rows are counted per range, and only the ranges that overlap the page
    are sorted.
    """
    _require_positive(page=page, page_size=page_size)
    offset = (page - 1) * page_size
    end = page * page_size
    if end <= SHALLOW_ROWS:
        numbered_df = _number_first_rows(df, end, order_by)
    else:
        ranges = assign_ranges(df, order_by)
        range_offsets = ranges.offsets(F.lit(1))
        first_range, last_range = (
            bisect_right(range_offsets, index) - 1 for index in (offset, end - 1)
        )
        numbered_df = ranges.between(first_range, last_range).withColumn(
            _POSITION, global_row_number(range_offsets, order_by)
        )
    return _select_position_first(
        numbered_df.filter(F.col(_POSITION).between(offset + 1, end)), df
    )


def read_page_after(
    df: DataFrame, cursor: Mapping[str, Any], page_size: int, distinct: bool = False
) -> DataFrame:
    """Return the page after `cursor`, which maps the sort columns to their values in the last row seen.

    `position` is relative to the page. The cost does not grow with page depth, and the cursor predicate is pushed
    down to the Parquet reader. Set `distinct` to drop duplicate rows.
    """
    _require_positive(page_size=page_size)
    remaining_df = df.filter(_is_after_cursor(cursor))
    if distinct and page_size <= SHALLOW_ROWS:
        # Spark applies the rank limit within each task, so only candidate rows for the page are shuffled.
        rank = F.dense_rank().over(Window.orderBy(*cursor))
        remaining_df = (
            remaining_df.withColumn(_POSITION, rank)
            .filter(F.col(_POSITION) <= page_size)
            .drop(_POSITION)
        )
    if distinct:
        remaining_df = remaining_df.distinct()
    return _select_position_first(
        _number_first_rows(remaining_df, page_size, list(cursor)), df
    )


def page_index(df: DataFrame, key: str, page_size: int) -> DataFrame:
    """Return page_no, first_id, last_id and row_count for each page when paginating by `key`."""
    _require_positive(page_size=page_size)
    numbered_df = assign_dense_ids(
        df.select(F.col(key).alias("key")), 0, "key", "position"
    )
    return numbered_df.groupBy(
        block_number("position", page_size).alias("page_no")
    ).agg(
        F.min_by("key", "position").alias("first_id"),
        F.max_by("key", "position").alias("last_id"),
        F.count("*").cast("int").alias("row_count"),
    )


def block_number(position_column: str, block_size: int) -> Column:
    """Map a 1-based position to its 1-based block number, with `block_size` positions per block."""
    return F.expr(f"({quoted(position_column)} - 1) div {int(block_size)} + 1")


def _number_first_rows(df: DataFrame, limit: int, order_by: Names) -> DataFrame:
    """Return the first `limit` rows with row numbers. The unpartitioned window only processes those rows."""
    order_by = as_list(order_by)
    return (
        df.orderBy(order_by)
        .limit(limit)
        .withColumn(_POSITION, F.row_number().over(Window.orderBy(order_by)))
    )


def _select_position_first(numbered_df: DataFrame, source_df: DataFrame) -> DataFrame:
    return numbered_df.select(
        F.col(_POSITION).cast("bigint").alias("position"),
        *map(quoted, source_df.columns),
    )


def _is_after_cursor(cursor: Mapping[str, Any]) -> Column:
    predicate = F.lit(False)
    for name, value in reversed(list(cursor.items())):
        column = F.col(name)
        if value is None:
            predicate = column.isNotNull() | predicate
        else:
            predicate = (column > F.lit(value)) | ((column == F.lit(value)) & predicate)
    return predicate


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be 1 or more, not {value}")
