"""Range partitioning into similarly sized ranges, so that order-dependent operations can run in parallel.

Boundaries are sampled, but a row's range ID depends only on its keys and is non-decreasing in sort order.
Results are therefore exact regardless of the sample, and a task retried after executor loss sees the same
rows. `repartitionByRange` cannot guarantee this: it resamples on every action, so counts from one action
would not match the partitions of the next.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from shelfmark.functions.columns import Names, as_list, temp_column_name
from shelfmark.session import parallelism
from shelfmark.sources.workspace import stage

RANGE = temp_column_name("range")
TIE_BREAKER = temp_column_name("tie_breaker")

MIN_ROWS_PER_RANGE = 2_000
MAX_ROWS_PER_RANGE = 2_000_000
# Caps the sample size and the number of boundaries in the plan. At this limit, ranges may exceed MAX_ROWS_PER_RANGE.
MAX_RANGES = 50_000
SAMPLE_PER_RANGE = 200
MAX_SAMPLE = 1_000_000

_BOUNDARY_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangePartitioning:
    """Rows with a 0-based range ID in the RANGE column. Range n + 1 starts at the JSON-encoded boundary `cuts[n]`."""

    rows: DataFrame
    key: Column
    cuts: Sequence[str]

    def one_task_each(self) -> DataFrame:
        return self.rows.repartitionById(len(self.cuts) + 1, RANGE)

    def offsets(self, value: Column) -> list[int]:
        """Return, for each range, the sum of an integer `value` over all preceding ranges."""
        if not self.cuts:
            return [0]
        sums = dict(self.rows.groupBy(RANGE).agg(F.sum(value)).collect())
        return list(
            accumulate(
                (sums.get(range_id) or 0 for range_id in range(len(self.cuts))),
                initial=0,
            )
        )

    def between(self, first: int, last: int) -> DataFrame:
        """Return the rows in ranges `first` through `last`, inclusive.

        Redundant predicates on the leading sort column let the Parquet reader skip row groups.
        """
        df, leading_key = self.rows, self.key["key_0"]
        if first > 0:
            start = self._cut(first - 1)
            df = df.filter(
                (self.key >= start)
                & (start["key_0"].isNull() | (leading_key >= start["key_0"]))
            )
        if last < len(self.cuts):
            end = self._cut(last)
            df = df.filter(
                (self.key < end)
                & (leading_key.isNull() | (leading_key <= end["key_0"]))
            )
        return df

    def _cut(self, number: int) -> Column:
        return _parse_boundaries(
            [self.cuts[number]], _get_key_type(self.rows, self.key)
        )[0]


def assign_ranges(
    rows: DataFrame, order_by: Names, sample_from: DataFrame | None = None
) -> RangePartitioning:
    """Assign each row a range ID based on `order_by`, ascending with nulls first.

    `rows` is read several times, so stage it first if it is expensive or non-deterministic. If its keys are
    unique, you can instead pass a cheaper table with a similar key distribution as `sample_from`.
    """
    order_by = as_list(order_by)
    key = F.struct(
        *(F.col(name).alias(f"key_{index}") for index, name in enumerate(order_by))
    )
    boundaries = _sample_boundaries(rows if sample_from is None else sample_from, key)
    if (
        len(set(boundaries)) < len(boundaries)
        and sample_from is None
        and TIE_BREAKER not in order_by
    ):
        # A hot key spans more than one range. Stage a random tie-breaker so its rows can be split across ranges.
        return assign_ranges(
            stage(rows.withColumn(TIE_BREAKER, F.rand())), [*order_by, TIE_BREAKER]
        )

    # Binary search with one projection per step, to stay within whole-stage code generation.
    key_type = _get_key_type(rows, key)
    range_id = F.col(RANGE)
    rows = rows.withColumn(RANGE, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        step = 1 << bit
        midpoint = F.get(
            _parse_boundaries(boundaries[step - 1 :: 2 * step], key_type),
            F.shiftright(range_id, bit + 1),
        )
        rows = rows.withColumn(
            RANGE, range_id + F.when(midpoint <= key, step).otherwise(0)
        )
    return RangePartitioning(rows, key, boundaries)


def _range_count(row_count: int, task_count: int) -> int:
    target_parallelism = min(task_count, row_count // MIN_ROWS_PER_RANGE)
    return min(
        max(2, target_parallelism, math.ceil(row_count / MAX_ROWS_PER_RANGE)),
        MAX_RANGES,
    )


def _sample_boundaries(rows: DataFrame, key: Column) -> list[str]:
    """Return sampled range boundaries as JSON, in ascending order. The number of ranges depends on the row count."""
    row_count = rows.count()
    if row_count == 0:
        return []
    range_count = _range_count(row_count, parallelism(rows.sparkSession))
    fraction = min(1.0, min(range_count * SAMPLE_PER_RANGE, MAX_SAMPLE) / row_count)
    sample_df = rows.select(key.alias("key")).sample(fraction=fraction, seed=0)

    def serialize(value: Column) -> Column:
        return F.to_json(value, _BOUNDARY_JSON_OPTIONS)

    def get_boundary(number: Column) -> Column:
        # Round-trip through JSON before sorting, since serialization can alter values such as invalid UTF-8 strings.
        boundary = F.get("keys", (number / range_count * F.size("keys")).cast("int"))
        return F.from_json(
            serialize(boundary),
            sample_df.schema["key"].dataType,
            _BOUNDARY_JSON_OPTIONS,
        )

    boundaries = F.sort_array(
        F.array_compact(
            F.transform(F.sequence(F.lit(1), F.lit(range_count - 1)), get_boundary)
        )
    )
    return (
        sample_df.agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .select(F.transform(boundaries, serialize))
        .first()[0]
    )


def _parse_boundaries(boundaries: Sequence[str], key_type: DataType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(key_type), _BOUNDARY_JSON_OPTIONS
    )


def _get_key_type(rows: DataFrame, key: Column) -> DataType:
    return rows.select(key).schema[0].dataType
