"""Deduplication by key. Rows are reduced map-side first, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list, temp_column_name, quoted

_RANK = temp_column_name("rank")


def keep_one_per_key(
    df: DataFrame, keys: Names, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first row for each key, treating null as a valid key.

    Without `order_by`, rows are ordered by all columns so that the result is deterministic.
    """
    return nth_per_key(df, keys, order_by or [quoted(name) for name in df.columns], 1)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, assuming rows with the same key are identical. Faster than dropDuplicates for wide rows."""
    return keep_one_per_key(df, key, [key])


def nth_per_key(
    df: DataFrame, keys: Names, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the n-th row for each key that has at least n rows.

    Spark limits each task's output to n rows per key, for n up to spark.sql.optimizer.windowGroupLimitThreshold.
    """
    rank = F.row_number().over(Window.partitionBy(as_list(keys)).orderBy(*order_by))
    return df.withColumn(_RANK, rank).filter(F.col(_RANK) == n).drop(_RANK)


def deduplicate_with_counts(
    df: DataFrame, compare_columns: Sequence[str], key: str
) -> DataFrame:
    """Deduplicate on `compare_columns`, keeping the full row with the lowest `key` in each group.

    Adds id_count (distinct keys in the group) and row_count (rows in the group). Null keys are dropped, and rows with
    the same key must be identical. At any nesting level, null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    row_struct = F.struct(*map(quoted, df.columns))
    keyed_df = df.filter(F.col(key).isNotNull())
    per_key_df = keyed_df.groupBy(F.col(key).alias("key")).agg(
        F.first(row_struct).alias("row"), F.count("*").alias("copies")
    )
    content = F.struct(*(quoted("row", name) for name in compare_columns))
    # The hash is the first grouping column only so that the sort rarely has to compare nested values.
    canonical_keys_df = per_key_df.groupBy(F.xxhash64(content), content).agg(
        F.min("key").alias("key"),
        F.count("*").alias("id_count"),
        F.sum("copies").alias("row_count"),
    )
    # Join back only keys and counts. Both sides have the same filters and use all of `per_key_df`, so its shuffle is reused.
    return (
        per_key_df.join(canonical_keys_df, "key")
        .filter("copies <= row_count")
        .select("row.*", "id_count", "row_count")
    )
