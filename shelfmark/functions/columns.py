"""Helpers for naming columns and combining conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Names = str | Sequence[str]


def as_list(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def temp_column_name(name: str) -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"__shelfmark_{name}"


def quoted(*path: str) -> str:
    """Quote a column or nested field path as a SQL identifier, treating dots and backticks in names literally."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_rule(
    rules: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items()),
        F.lit(otherwise),
    )
