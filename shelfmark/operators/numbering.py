"""Row numbers, running totals and lead values, without moving a whole table or group into a single partition.

Each range of the sort order is a separate window partition, and state from other ranges is passed in as one
carry value per range. All ordering is ascending with nulls first. See `assign_ranges` for `sample_from` and
the requirements on the input DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list, temp_column_name
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.ranges import (
    RANGE,
    TIE_BREAKER,
    RangePartitioning,
    assign_ranges,
)
from shelfmark.sources.workspace import stage

_SUMMARY = temp_column_name("summary")
_CARRY = temp_column_name("carry")
_SERIAL = temp_column_name("serial")


def assign_dense_ids(
    df: DataFrame,
    start: int,
    order_by: Names = (),
    id_column: str = "asset_id",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive 64-bit IDs in the given order, beginning at start + 1.

    Without `order_by`, rows are numbered in their existing partition order, which avoids shuffling them.
    """
    if not order_by:
        return _assign_ids_by_partition(df, start, id_column)
    ranges = assign_ranges(df, order_by, sample_from)
    numbered_df = ranges.one_task_each().withColumn(
        id_column, global_row_number(ranges.offsets(F.lit(1)), order_by) + start
    )
    return numbered_df.drop(RANGE, TIE_BREAKER)


def global_row_number(range_offsets: Sequence[int], order_by: Names) -> Column:
    """Return the 1-based row number across all ranges, given the number of rows preceding each range."""
    return _lookup_by_range(range_offsets) + F.row_number().over(
        _range_window([], as_list(order_by))
    )


def running_total(
    df: DataFrame,
    value: Column,
    output_column: str,
    group_by: Names,
    order_by: Names,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of a non-null integer `value` within each group, including the current row.

    Null is a valid group key. If `group_by` is empty, the whole table is one group.
    """
    group_by = as_list(group_by)
    order_by = as_list(order_by)
    ranges = assign_ranges(df, group_by + order_by, sample_from)
    if group_by:
        preceding_window = (
            Window.partitionBy(*group_by)
            .orderBy(RANGE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_carry_df = _with_carry(
            ranges, group_by, F.sum(value), F.sum(_SUMMARY).over(preceding_window)
        )
    else:
        with_carry_df = ranges.one_task_each().withColumn(
            _CARRY, _lookup_by_range(ranges.offsets(value))
        )
    cumulative_window = _range_window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(value).over(cumulative_window) + F.coalesce(_CARRY, F.lit(0))
    return with_carry_df.withColumn(output_column, total).drop(
        RANGE, TIE_BREAKER, _CARRY
    )


def next_value(
    df: DataFrame,
    column: str,
    output_column: str,
    group_by: Names,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Sort each group by a non-null `column` and add its lead value, which is null for the group's last row."""
    group_by = as_list(group_by)
    ranges = assign_ranges(df, [*group_by, column], sample_from)
    next_range_min = F.lead(_SUMMARY).over(Window.partitionBy(*group_by).orderBy(RANGE))
    return (
        _with_carry(ranges, group_by, F.min(column), next_range_min)
        .withColumn(
            output_column,
            F.coalesce(F.lead(column).over(_range_window(group_by, [column])), _CARRY),
        )
        .drop(RANGE, TIE_BREAKER, _CARRY)
    )


def _assign_ids_by_partition(df: DataFrame, start: int, id_column: str) -> DataFrame:
    """Assign IDs from per-partition sequence numbers, which are staged so that task retries cannot change the IDs."""
    staged_df = stage(
        df.withColumns(
            {RANGE: F.spark_partition_id(), _SERIAL: F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        staged_df.groupBy(RANGE)
        .agg(F.count("*").alias("size"), F.min(_SERIAL).alias("first"))
        .collect()
    )
    offsets, next_id = {}, start + 1
    for stats in sorted(partition_stats):
        offsets[stats[RANGE]], next_id = next_id - stats.first, next_id + stats.size
    offset = _lookup_by_range(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return staged_df.withColumn(id_column, F.col(_SERIAL) + offset).drop(RANGE, _SERIAL)


def _lookup_by_range(values_by_range: Sequence[int]) -> Column:
    return F.get(
        F.from_json(F.lit(json.dumps(values_by_range)), "array<bigint>"), F.col(RANGE)
    )


def _range_window(group_by: list[str], order_by: list[str]) -> WindowSpec:
    return Window.partitionBy(*group_by, RANGE).orderBy(*order_by)


def _with_carry(
    ranges: RangePartitioning, group_by: list[str], summary: Column, carry: Column
) -> DataFrame:
    """Add a carry value to each row, computed from the summaries of its group's other ranges."""
    carry_df = (
        ranges.rows.groupBy(*group_by, RANGE)
        .agg(summary.alias(_SUMMARY))
        .select(*group_by, RANGE, carry.alias(_CARRY))
        .filter(F.col(_CARRY).isNotNull())
    )
    # Safe to broadcast: at most one group spans each range boundary, so there are fewer than MAX_RANGES rows.
    return join_lookup(
        ranges.one_task_each(),
        F.broadcast(carry_df),
        [*group_by, RANGE],
        nulls_match=True,
    )
