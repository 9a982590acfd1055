"""Validate and remap ids in scalar or array columns against a lookup table.

The strategy depends on the lookup's size, which is checked first. A small lookup, such as categories, is inlined
in the expression to avoid a shuffle. A larger one is joined, but only to the distinct values or arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmark.functions.columns import temp_column_name
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.skew import join_skewed
from shelfmark.sources.workspace import stage

MAX_INLINED_ROWS = 1_000

_NEW = temp_column_name("new")
_LIST = temp_column_name("list")


def flag_unknown(
    rows: DataFrame, column: str, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `column` has a non-null value missing from the lookup's `key` column."""
    lookup = lookup.select(F.col(key).alias(column)).dropna()
    if (lookup_rows := _collect_if_small(lookup)) is not None:
        return rows.withColumn(flag_column, _is_unknown(F.col(column), lookup_rows))
    unknown = (
        rows.select(column)
        .dropna()
        .distinct()
        .join(lookup.distinct(), column, "left_anti")
    )
    return join_skewed(
        rows, stage(unknown).withColumn(flag_column, F.lit(True)), column
    ).fillna({flag_column: False})


def flag_unknown_elements(
    rows: DataFrame, column: str, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Like `flag_unknown`, but check the non-null elements of an array column."""
    lookup = lookup.select(F.col(key).alias("element")).dropna()
    if (lookup_rows := _collect_if_small(lookup)) is not None:
        flagged = rows.withColumn(
            flag_column,
            F.exists(column, lambda element: _is_unknown(element, lookup_rows)),
        )
    else:
        unknown = join_lookup(
            _explode_distinct_lists(rows, column).dropna(),
            lookup.distinct(),
            "element",
            "left_anti",
        )
        flagged = _join_on_list_digest(
            rows,
            column,
            unknown.select(_LIST, F.lit(True).alias(flag_column)).distinct(),
        )
    return flagged.fillna({flag_column: False})


def update_list_elements(
    rows: DataFrame,
    column: str,
    mapping: DataFrame,
    old_column: str,
    new_column: str,
    *,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Remap the array elements in `column` from the mapping's `old_column` values to its `new_column` values.

    Array order and length are preserved. Unmatched elements are kept, or set to null if `keep_unmatched` is
    false. The mapping must be unique on `old_column` and contain no nulls.
    """

    def remap(element: Column, replacement: Column) -> Column:
        return F.coalesce(replacement, element) if keep_unmatched else replacement

    lookup = mapping.select(
        F.col(old_column).alias("element"), F.col(new_column).alias("new")
    )
    if (lookup_rows := _collect_if_small(lookup)) is not None:
        arrays = (
            F.lit([row[name] for row in lookup_rows]).cast(rows.schema[column].dataType)
            for name in lookup.columns
        )
        lookup_map = F.map_from_arrays(*arrays)
        return rows.withColumn(
            column,
            F.transform(column, lambda x: remap(x, F.try_element_at(lookup_map, x))),
        )

    value = remap(F.col("element"), F.col("new"))
    changed_lists = (
        join_lookup(_explode_distinct_lists(rows, column), lookup, "element")
        .groupBy(_LIST)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", value.alias("value"))))[
                "value"
            ].alias(_NEW),
            F.bool_and(value.eqNullSafe(F.col("element"))).alias("unchanged"),
        )
        .filter(~F.col("unchanged"))
        .select(_LIST, _NEW)
    )
    return (
        _join_on_list_digest(rows, column, changed_lists)
        .withColumn(column, F.coalesce(_NEW, column))
        .drop(_NEW)
    )


def _collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are too many to inline."""
    collected = rows.take(MAX_INLINED_ROWS + 1)
    return collected if len(collected) <= MAX_INLINED_ROWS else None


def _is_unknown(value: Column, lookup_rows: list[Row]) -> Column:
    return value.isNotNull() & ~value.isin([row[0] for row in lookup_rows])


def _list_digest(column: str) -> Column:
    """Hash an array to identify it after exploding. Unlike a row number, the hash is stable across task retries."""
    return F.unhex(F.sha2(F.to_json(column), 256))


def _explode_distinct_lists(rows: DataFrame, column: str) -> DataFrame:
    """Explode each distinct array into rows of array digest, position and element."""
    distinct_lists = (
        rows.filter(F.size(column) > 0)
        .select(_list_digest(column).alias(_LIST), column)
        .distinct()
    )
    return distinct_lists.select(
        _LIST, F.posexplode(column).alias("position", "element")
    )


def _join_on_list_digest(rows: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Join on the array digest. Null and empty arrays, often the majority, bypass the join to avoid skew."""
    has_elements = F.coalesce(F.size(column) > 0, F.lit(False))
    joined = join_lookup(
        rows.filter(has_elements).withColumn(_LIST, _list_digest(column)),
        stage(lookup),
        _LIST,
    )
    return union_all([joined.drop(_LIST), rows.filter(~has_elements)])
