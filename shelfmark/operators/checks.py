"""Data quality checks for keys, nulls and maximum ids. Those returning DataFrames can be combined into one action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import KeyViolation
from shelfmark.functions.columns import Names, as_list
from shelfmark.functions.nested import dotted, non_null_counts, leaf_paths
from shelfmark.operators.combining import union_all
from shelfmark.sources.inputs import create_small_dataframe


def duplicate_keys(df: DataFrame, keys: Names) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`. Nulls are treated as equal."""
    return (
        df.groupBy(as_list(keys))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def has_duplicates(df: DataFrame, keys: Names) -> DataFrame:
    """Return a single row whose `has_duplicates` column is true if any two rows match on all `keys`."""
    return (
        duplicate_keys(df, keys)
        .limit(1)
        .agg((F.count("*") > 0).alias("has_duplicates"))
    )


def has_null(df: DataFrame, columns: Names) -> DataFrame:
    """Return one row per column or nested field, with `column_path` and `has_null`.

    Each column is filtered separately, so Parquet null-count statistics can skip columns without nulls
    and each task stops at the first null it finds.
    """
    names = as_list(columns)
    defaults_df = create_small_dataframe(
        df.sparkSession,
        [(name, False) for name in names],
        "column_path string, has_null boolean",
    )
    null_samples = {name: df.filter(F.col(name).isNull()).limit(1) for name in names}
    null_flags = (
        sample.select(F.lit(name), F.lit(True)).toDF(*defaults_df.columns)
        for name, sample in null_samples.items()
    )
    return (
        union_all([defaults_df, *null_flags])
        .groupBy("column_path")
        .agg(F.bool_or("has_null").alias("has_null"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return `column_path`, `row_count` and `null_count` for each leaf field, computed in a single pass."""
    paths = leaf_paths(df.schema)
    counts_by_path = F.map_from_arrays(
        F.lit([dotted(path) for path in paths]), non_null_counts(paths)
    )
    return (
        df.agg(F.count("*").alias("row_count"), counts_by_path.alias("per_leaf"))
        .select("row_count", F.explode("per_leaf").alias("column_path", "filled"))
        .select(
            "column_path",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
        )
    )


def column_max(df: DataFrame, column: str) -> DataFrame:
    """Return one row with `max_value` (null if no values) and `next_id` (0 if no values, null on 64-bit overflow)."""
    max_value = F.max(column).cast("bigint")
    return df.agg(
        max_value.alias("max_value"),
        F.try_add(F.coalesce(max_value, F.lit(-1)), F.lit(1)).alias("next_id"),
    )


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum id, or -1 if there are none so that new ids start at 0."""
    max_id = df.agg(F.max(column)).first()[0]
    return -1 if max_id is None else max_id


def require_unique_key(df: DataFrame, column: str) -> None:
    """Raise KeyViolation if the column contains a null or duplicate value."""
    key_counts = df.groupBy(F.col(column).alias("key")).agg(
        F.count("*").alias("row_count")
    )
    violation = key_counts.filter(
        F.col("key").isNull() | (F.col("row_count") > 1)
    ).first()
    if violation is not None:
        raise KeyViolation(
            f"{column} is {violation.key!r} in {violation.row_count} row(s)"
        )
