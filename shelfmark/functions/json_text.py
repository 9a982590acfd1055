"""JSON serialisation of rows, with explicit nulls, unescaped Unicode and timestamps as plain UTC strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfmark.functions.columns import any_of, quoted
from shelfmark.functions.nested import Path, leaf_paths
from shelfmark.functions.values import format_timestamp_ntz, to_utc_timestamp_ntz

WRITE_OPTIONS = {"ignoreNullFields": "false"}
READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


def json_columns(schema: StructType) -> list[Column]:
    """Return the schema's columns with all timestamps, including nested ones, formatted as strings for export."""
    return [
        _format_timestamps(F.col(quoted(field.name)), field.dataType).alias(field.name)
        for field in schema
    ]


def json_record(schema: StructType) -> Column:
    """Serialise the entire row as a JSON object."""
    return F.to_json(F.struct(*json_columns(schema)), WRITE_OPTIONS)


def partial_json_record(schema: StructType, non_null_counts: Column) -> Column:
    """Serialise the row as a JSON object, omitting leaf fields that are null in every row of its export.

    `non_null_counts` holds the export's non-null count for each leaf, in schema order. This allows multiple exports
    with different columns to be written in a single pass. Null fields of structs inside arrays are dropped.
    """
    leaf_index = {path: index for index, path in enumerate(leaf_paths(schema))}
    json_null = F.parse_json(F.lit("null"))

    def build_struct(struct_type: StructType, parent: Path) -> Column:
        """Emit each field twice: as its value and as a JSON null. At most one is non-null and gets serialised."""
        candidates = []
        for field in struct_type:
            path = (*parent, field.name)
            value = F.col(quoted(*path))
            include = any_of(
                F.get(non_null_counts, leaf_index[leaf]) > 0
                for leaf in leaf_index
                if leaf[: len(path)] == path
            )
            if isinstance(field.dataType, StructType):
                formatted = F.when(
                    value.isNotNull() & include, build_struct(field.dataType, path)
                )
            else:
                formatted = _format_timestamps(value, field.dataType)
            candidates += [
                formatted.alias(field.name),
                F.when(value.isNull() & include, json_null).alias(field.name),
            ]
        return F.struct(*candidates)

    record = F.to_json(build_struct(schema, ()), {"ignoreNullFields": "true"})
    # The lambda also excludes this from whole-stage codegen, which would generate a method too large to compile.
    return F.when(F.exists(non_null_counts, lambda count: count > 0), record).otherwise(
        "{}"
    )


def _format_timestamps(value: Column, data_type: DataType) -> Column:
    if not _contains_timestamps(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _format_timestamps(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _format_timestamps(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return format_timestamp_ntz(
        to_utc_timestamp_ntz(value) if isinstance(data_type, TimestampType) else value
    )


def _contains_timestamps(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_timestamps(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_timestamps(field.dataType) for field in data_type)
    return isinstance(data_type, (TimestampType, TimestampNTZType))
