"""Update a table's values from a lookup table. Rows are never added or removed, and null keys never match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.errors import AmbiguousLookup
from shelfmark.functions.columns import all_of, temp_column_name
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.skew import join_skewed

# Maps target column names to lookup column names.
ColumnPairs = Mapping[str, str]

_NEW = temp_column_name("new")


def update_from_lookup(
    target: DataFrame,
    lookup: DataFrame,
    on: ColumnPairs,
    assign: ColumnPairs,
    *,
    check: bool = True,
    skewed: bool = False,
) -> DataFrame:
    """Overwrite columns in matched rows, like MERGE ... WHEN MATCHED THEN UPDATE.

    `on` and `assign` map the target's join keys and value columns to the lookup's. Matched values, including
    nulls, overwrite the target column and are cast to its type. Raises AmbiguousLookup if a target row matches
    multiple lookup rows; pass check=False only if the lookup keys are guaranteed to be unique. With `skewed`,
    the target is sampled for hot keys first; see `join_skewed`.
    """
    if check:
        require_unambiguous(target, lookup, on)
    new_values = F.col(_NEW)
    updates = {
        name: F.when(new_values.isNotNull(), new_values[name]).otherwise(F.col(name))
        for name in assign
    }
    join_fn = join_skewed if skewed else join_lookup
    return (
        join_fn(target, _select_update_values(target, lookup, on, assign), list(on))
        .withColumns(updates)
        .drop(_NEW)
    )


def find_rows_to_update(
    target: DataFrame, lookup: DataFrame, on: ColumnPairs, assign: ColumnPairs
) -> DataFrame:
    """Return the target rows that `update_from_lookup` would change, with their current values."""
    is_changed = F.struct(*assign) != F.col(_NEW)
    return join_lookup(
        target,
        _select_update_values(target, lookup, on, assign),
        list(on),
        "left_semi",
        where=is_changed,
    )


def find_ambiguous_keys(
    target: DataFrame, lookup: DataFrame, on: ColumnPairs
) -> DataFrame:
    """Return the duplicate lookup keys that match a target row, with lookup_rows and target_rows counts."""
    target_counts = target.groupBy(*on).agg(F.count("*").alias("target_rows"))
    return _find_duplicate_keys(lookup, on).join(target_counts, list(on))


def require_unambiguous(target: DataFrame, lookup: DataFrame, on: ColumnPairs) -> None:
    """Raise AmbiguousLookup if any key is ambiguous. The target is read only if the lookup has duplicate keys."""
    if _find_duplicate_keys(lookup, on).isEmpty():
        return
    example = find_ambiguous_keys(target, lookup, on).first()
    if example is not None:
        raise AmbiguousLookup(
            f"the lookup has several rows for a matched key: {example.asDict()}"
        )


def _select_update_values(
    target: DataFrame, lookup: DataFrame, on: ColumnPairs, assign: ColumnPairs
) -> DataFrame:
    keys = (F.col(source).alias(name) for name, source in on.items())
    values = (
        F.col(source).cast(target.schema[name].dataType).alias(name)
        for name, source in assign.items()
    )
    return lookup.select(*keys, F.struct(*values).alias(_NEW))


def _find_duplicate_keys(lookup: DataFrame, on: ColumnPairs) -> DataFrame:
    return (
        lookup.filter(all_of(F.col(source).isNotNull() for source in on.values()))
        .groupBy(*(F.col(source).alias(name) for name, source in on.items()))
        .agg(F.count("*").alias("lookup_rows"))
        .filter(F.col("lookup_rows") > 1)
    )
