"""Single-pass approximate aggregations that shuffle small, fixed-size sketches instead of rows.

Sketches are merged in two stages, since a very large scan with a million tasks would overload a single reducer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
HLL_PRECISION = 15
# A KLL sketch of this size has a normalized rank error below 0.3% with 99% confidence.
KLL_SIZE = 1_000
# A frequent-items sketch has a maximum error of 3.5 * n / size. This many entries per potential heavy hitter
# keeps the error well within the margin of `share` / 4 on either side of the threshold.
ENTRIES_PER_HEAVY_HITTER = 40

# Number of sketches remaining after the first merge stage.
_INTERMEDIATE_SKETCHES = 1_000


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_name, value_count (exact) and distinct_estimate for the non-null values of each column."""

    def build_hll_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION
        )

    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("value_count")
    )
    grouped_sketches = _build_column_sketches(rows, columns, build_hll_sketch).groupBy(
        "column_name"
    )
    return grouped_sketches.agg(
        F.sum("value_count").alias("value_count"), estimate.alias("distinct_estimate")
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return column_name, key_value and row_estimate for frequent non-null values in columns of the same type.

    Values in at least `share` of the rows are always reported; values in less than half that fraction never are.
    """
    threshold = 0.75 * share
    # Upper bound on the number of values that can reach the threshold, plus one for null.
    top_k = math.ceil(1 / threshold) + 1
    sketch_size = F.lit(top_k * ENTRIES_PER_HEAVY_HITTER)
    sketches_df = _build_column_sketches(
        rows,
        columns,
        lambda value: F.call_function("approx_top_k_accumulate", value, sketch_size),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    return (
        sketches_df.groupBy("column_name")
        .agg(F.sum("row_count").alias("total"), top_items.alias("top"))
        .select(
            "total", "column_name", F.inline("top").alias("key_value", "row_estimate")
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("row_estimate") >= threshold * F.col("total"))
        )
        .drop("total")
    )


def estimate_percentiles(
    rows: DataFrame, group_by: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `count` and one column per percentile (e.g. area_p50) for each group that has values.

    Values must be doubles; null and NaN are ignored. Each estimate is an actual value from its group.
    """
    values_df = rows.select(group_by, column).dropna(subset=column)
    sketches_df = values_df.groupBy(group_by, _intermediate_sketch_id()).agg(
        F.count("*").alias("count"),
        F.kll_sketch_agg_double(column, KLL_SIZE).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_double("sketch", KLL_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    estimates_df = sketches_df.groupBy(group_by).agg(
        F.sum("count").alias("count"), estimates.alias("estimates")
    )
    percentile_columns = (
        F.get("estimates", index).alias(f"{column}_p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return estimates_df.select(group_by, "count", *percentile_columns)


def _intermediate_sketch_id() -> Column:
    """Return the ID of the intermediate sketch that the current partition's sketch is merged into."""
    return (F.spark_partition_id() % _INTERMEDIATE_SKETCHES).alias("share")


def _build_column_sketches(
    rows: DataFrame, columns: Sequence[str], sketch_fn: Callable[[Column], Column]
) -> DataFrame:
    """Build intermediate sketches, at least one per column, as column_name, row_count, value_count and `sketch`."""

    def summarize_column(name: str) -> Column:
        counts = (F.count("*").alias("row_count"), F.count(name).alias("value_count"))
        return F.struct(
            F.lit(name).alias("column_name"),
            *counts,
            sketch_fn(F.col(name)).alias("sketch"),
        )

    summaries = F.array(*map(summarize_column, columns)).alias("summaries")
    empty_sketches_df = rows.limit(0).agg(summaries)
    return (
        rows.groupBy(_intermediate_sketch_id())
        .agg(summaries)
        .select("summaries")
        .union(empty_sketches_df)
        .select(F.inline("summaries"))
    )
