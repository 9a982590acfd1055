"""Pruning of all-null columns and nested fields."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmark.functions.columns import temp_column_name
from shelfmark.functions.nested import (
    Path,
    dotted,
    non_null_counts,
    leaf_paths,
    project_leaves,
)
from shelfmark.operators.combining import union_all

MAX_GROUPS = 1_000

_GROUP = temp_column_name("group")


@dataclass(frozen=True)
class Profile:
    """A row count and the leaf fields that have at least one non-null value, in schema order."""

    row_count: int
    filled: tuple[Path, ...]

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.select(*project_leaves(self.filled))

    def describe(self) -> dict:
        return {
            "row_count": self.row_count,
            "kept_columns": [dotted(path) for path in self.filled],
        }


def drop_all_null_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop leaf fields that are null in every row, along with any structs left empty.

    Empty arrays, empty strings and NaN count as non-null. `keep` lists dotted paths of leaf fields to always retain.
    An empty DataFrame is returned unchanged.
    """
    profile = profile_tables({"rows": df})["rows"]
    if profile.row_count == 0:
        return df
    retained_paths = [
        path
        for path in leaf_paths(df.schema)
        if path in profile.filled or dotted(path) in keep
    ]
    return df.select(*project_leaves(retained_paths))


def profile_tables(tables: Mapping[str, DataFrame]) -> dict[str, Profile]:
    """Profile several tables in one action, with one pass over each."""
    paths = {name: leaf_paths(df.schema) for name, df in tables.items()}
    counts_df = union_all(
        df.agg(F.lit(name).alias("name"), *_count_aggregates(paths[name]))
        for name, df in tables.items()
    )
    counts_by_table = {row.name: row for row in counts_df.collect()}
    return {name: _build_profile(paths[name], counts_by_table[name]) for name in tables}


def profile_groups(
    df: DataFrame, column: str, max_groups: int = MAX_GROUPS
) -> dict[Any, Profile]:
    """Group by `column` and profile each group in one pass. Raise ValueError if there are more than `max_groups`."""
    paths = leaf_paths(df.schema)
    group_counts = count_non_null(
        df.withColumn(_GROUP, F.col(column)), _GROUP, paths
    ).take(max_groups + 1)
    if len(group_counts) > max_groups:
        raise ValueError(
            f"{column} has more than {max_groups} values, too many to give each a table"
        )
    return {row[_GROUP]: _build_profile(paths, row) for row in group_counts}


def count_non_null(df: DataFrame, group_by: str, paths: list[Path]) -> DataFrame:
    """Return row_count and `filled`, the non-null count of each leaf field, for each group."""
    return df.groupBy(group_by).agg(*_count_aggregates(paths))


def _count_aggregates(paths: list[Path]) -> list[Column]:
    return [F.count("*").alias("row_count"), non_null_counts(paths).alias("filled")]


def _build_profile(paths: list[Path], counts: Row) -> Profile:
    return Profile(
        counts.row_count,
        tuple(
            path for path, non_null_count in zip(paths, counts.filled) if non_null_count
        ),
    )
