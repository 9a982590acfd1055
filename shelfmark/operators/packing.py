"""Bin packing with a fixed bin capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list, temp_column_name, quoted
from shelfmark.operators.numbering import running_total

_IS_LONG = temp_column_name("is_long")
_LENGTH = temp_column_name("length")
_END = temp_column_name("end")


def assign_bins(
    df: DataFrame,
    group_by: Names,
    order_by: Names,
    size_column: str,
    capacity: int,
    output_column: str,
) -> DataFrame:
    """Assign bin numbers within each group so that only single-item bins can exceed `capacity`.

    Items share a bin if their start offsets, by cumulative size, fall in the same interval of half the capacity.
    Items larger than one interval are sorted last and each get their own bin. A group therefore uses at most
    one bin plus one for every full interval in its total size.
    """
    half_capacity = capacity // 2
    if half_capacity < 1:
        raise ValueError(f"capacity must be 2 or more, not {capacity}")
    sized_df = df.withColumns(
        {
            _IS_LONG: F.when(F.col(size_column) > half_capacity, 1).otherwise(0),
            _LENGTH: F.least(F.greatest(size_column, F.lit(0)), F.lit(half_capacity)),
        }
    )
    cumulative_df = running_total(
        sized_df, F.col(_LENGTH), _END, group_by, [_IS_LONG, *as_list(order_by)]
    )
    start_interval = F.expr(f"({quoted(_END)} - {quoted(_LENGTH)}) div {half_capacity}")
    return cumulative_df.withColumn(
        output_column, start_interval + F.col(_IS_LONG)
    ).drop(_IS_LONG, _LENGTH, _END)
