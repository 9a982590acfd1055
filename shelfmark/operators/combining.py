"""Union helpers and skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, all_of, as_list, temp_column_name, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    even: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed or null, to a lookup table with few rows per key.

    The result has the columns of `rows` in their original order, followed by the lookup's non-key columns.
    `where` is an additional join condition.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read directly from a
    shuffle. If the lookup was just grouped by the join key, Spark reuses that partitioning and the hot key stays
    in one task. Joining on a copy of the key forces a separate shuffle of the lookup. Set `even` to skip this
    when keys are evenly distributed, such as when joining a table on its primary key.
    """
    key_aliases = {
        key: temp_column_name(f"key_{index}") for index, key in enumerate(as_list(on))
    }
    lookup_keys = [
        (F.col(key) if even else _opaque_copy(F.col(key))).alias(alias)
        for key, alias in key_aliases.items()
    ]
    lookup = lookup.select(
        *lookup_keys,
        *(quoted(name) for name in lookup.columns if name not in key_aliases),
    )
    keys_equal = F.equal_null if nulls_match else lambda left, right: left == right
    condition = all_of(
        keys_equal(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup, condition if where is None else condition & where, how
    ).drop(*key_aliases.values())


def _opaque_copy(column: Column) -> Column:
    """Wrap a column in an identity expression that the optimizer does not simplify away."""
    return F.greatest(column, column)
