"""Traversal and projection of nested schemas. A leaf is any non-struct column or field, including arrays."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.columns import quoted

Path = tuple[str, ...]


def leaf_paths(schema: StructType, parent: Path = ()) -> list[Path]:
    """Return the path of every leaf field, in schema order."""
    paths = []
    for field in schema:
        path = (*parent, field.name)
        paths += (
            leaf_paths(field.dataType, path)
            if isinstance(field.dataType, StructType)
            else [path]
        )
    return paths


def dotted(path: Path) -> str:
    return ".".join(path)


def non_null_counts(paths: Collection[Path]) -> Column:
    """Build an aggregate that counts each leaf's non-null values. A leaf inside a null struct is treated as null."""
    return F.expr(f"array({', '.join(f'count({quoted(*path)})' for path in paths)})")


def project_leaves(selected_paths: Collection[Path], parent: Path = ()) -> list[Column]:
    """Project only the given leaf fields, preserving their nesting and the given order. Null structs stay null."""
    depth = len(parent)
    columns = []
    for name in dict.fromkeys(path[depth] for path in selected_paths):
        path = (*parent, name)
        value = F.col(quoted(*path))
        if path not in selected_paths:
            fields = project_leaves(
                [leaf for leaf in selected_paths if leaf[depth] == name], path
            )
            value = F.when(value.isNotNull(), F.struct(*fields))
        columns.append(value.alias(name))
    return columns
