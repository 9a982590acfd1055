"""Table schemas for the catalogue and its underlying object store and version logs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructType,
)

from shelfmark.errors import SchemaMismatch

# Lossless type widenings, each ordered from narrowest to widest.
_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


@dataclass(frozen=True)
class Table:
    """A table definition.

    `key` is never null, and rows with the same key are exact duplicates. `few_partitions` indicates that the
    `partition` column has low cardinality, so the table can be written without a shuffle.
    """

    name: str
    ddl: str
    key: str | None = None
    partition: str | None = None
    few_partitions: bool = False

    @cached_property
    def schema(self) -> StructType:
        return DataType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Apply the declared column order and types, or raise SchemaMismatch if that can't be done losslessly."""
        mismatches = _find_type_mismatches(df.schema, self.schema, self.name)
        if mismatches:
            raise SchemaMismatch("; ".join(mismatches))
        actual_types = dict(df.dtypes)
        fields_to_cast = [
            field
            for field in self.schema
            if actual_types[field.name] != field.dataType.simpleString()
        ]
        if any(isinstance(field.dataType, StructType) for field in fields_to_cast):
            # DataFrame.to matches nested fields by name but rebuilds every struct, preventing nested column pruning.
            return df.to(self.schema)
        casts = {
            field.name: F.col(field.name).cast(field.dataType)
            for field in fields_to_cast
        }
        return df.select(*self.columns).withColumns(casts)

    def complete(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema, filling missing columns with nulls and dropping undeclared ones."""
        missing_columns = {
            name: F.lit(None) for name in self.columns if name not in df.columns
        }
        return self.conform(df.withColumns(missing_columns).select(*self.columns))

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance for writing if needed, so small partitions get one file each and large ones span many tasks."""
        return (
            df
            if self.partition is None or self.few_partitions
            else df.hint("rebalance", self.partition)
        )


def _find_type_mismatches(actual: DataType, expected: DataType, path: str) -> list[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        mismatches = [
            f"{path}.{name} is not declared"
            for name in actual.names
            if name not in expected.names
        ]
        for field in expected:
            if field.name in actual.names:
                mismatches += _find_type_mismatches(
                    actual[field.name].dataType, field.dataType, f"{path}.{field.name}"
                )
            else:
                mismatches.append(f"{path}.{field.name} is missing")
        return mismatches
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_type_mismatches(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    can_widen = any(
        expected in types and actual in types[: types.index(expected)]
        for types in _WIDENINGS
    )
    if actual in (expected, NullType()) or can_widen:
        return []
    return [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]


# Schemas and partition columns of the nine catalogue tables. All integer ids are 64-bit.
DATASET_INFO = Table(
    "dataset_info",
    """dataset_id bigint, data_name string, task string, modality string, country string,
    source_type string, status string, is_public boolean, version string, contributor string,
    date_created timestamp, license_id bigint, publish_uri string, description string""",
    key="dataset_id",
    partition="data_name",
)
LICENSES = Table(
    "licenses",
    "license_id bigint, name string, url string, notes string",
    key="license_id",
)
SENSORS = Table(
    "sensors",
    "sensor_id bigint, type string, name string, intrinsics array<double>, extrinsics array<double>",
    key="sensor_id",
)
ASSETS = Table(
    "assets",
    """asset_id bigint, data_name string, filename string, uri string, source_type string,
    width int, height int, depth int, duration double, point_count int, sensor_id array<bigint>,
    frame_rate double, timestamp timestamp, location string""",
    key="asset_id",
    partition="data_name",
)
CATEGORIES = Table(
    "categories",
    "category_id bigint, name string, supercategory string, domain string",
    key="category_id",
    partition="domain",
)
ANNOTATIONS = Table(
    "annotations",
    """annotation_id string, split_name string, asset_id bigint, annotation_type string,
    category_id bigint, category_ids array<bigint>,
    geometry struct<
        bbox2d: struct<x: double, y: double, width: double, height: double, coord_sys: string>,
        file_ref: struct<type: string, file_name: string, uri: string, width: int, height: int,
            palette_format: string>,
        bbox3d: struct<center: array<double>, size: array<double>, rotation: array<double>,
            coord_sys: string>,
        polygon: struct<points: array<array<double>>, coord_sys: string>,
        keypoints: struct<points: array<double>, num_joints: int, coord_sys: string>>""",
    key="annotation_id",
    partition="annotation_type",
    few_partitions=True,
)
SPLITS = Table(
    "splits",
    "dataset_id bigint, split_name string, asset_ids array<bigint>, count int",
    partition="dataset_id",
)
ANNOTATE_USER = Table(
    "annotate_user",
    "user_id string, username string, role string, organization string",
    key="user_id",
)
IMPORT_USER = Table(
    "import_user",
    "username string, import_time timestamp, last_updated_time timestamp, dataset_name string",
)

CATALOGUE_TABLES = (
    DATASET_INFO,
    LICENSES,
    SENSORS,
    ASSETS,
    CATEGORIES,
    ANNOTATIONS,
    SPLITS,
    ANNOTATE_USER,
    IMPORT_USER,
)

# STORED_OBJECTS has one row per file in the object store; TABLE_SNAPSHOTS has one row per table commit.
STORED_OBJECTS = Table(
    "stored_objects",
    "bucket string, object_name string, size_bytes bigint, last_modified timestamp, content binary",
)
TABLE_SNAPSHOTS = Table(
    "table_snapshots",
    """snapshot_id bigint, parent_id bigint, branch string, table_name string, committed_at timestamp,
    operation string, data_files array<string>""",
    key="snapshot_id",
    partition="branch",
    few_partitions=True,
)


def _define_edit_log(name: str, columns_ddl: str) -> Table:
    """Define an edit log with one row per change on a branch: the full new row, or the key of a deleted row."""
    ddl = f"edit_id bigint, branch string, committed_at timestamp, is_delete boolean, {columns_ddl}"
    return Table(name, ddl, key="edit_id", partition="branch", few_partitions=True)


BRANCH_EDITS = _define_edit_log("branch_edits", ASSETS.ddl)
# The five small tables share one edit log, which contains the union of their columns.
METADATA_EDITS = _define_edit_log(
    "metadata_edits",
    f"""table_name string, {DATASET_INFO.ddl}, {CATEGORIES.ddl}, sensor_id bigint, type string,
    intrinsics array<double>, extrinsics array<double>, url string, notes string, {ANNOTATE_USER.ddl}""",
)
EDIT_LOGS = (
    dict.fromkeys(CATALOGUE_TABLES, METADATA_EDITS)
    | {
        table: _define_edit_log(f"{table.name}_edits", table.ddl)
        for table in (ANNOTATIONS, SPLITS, IMPORT_USER)
    }
    | {ASSETS: BRANCH_EDITS}
)

TABLES = {
    table.name: table
    for table in (
        *CATALOGUE_TABLES,
        STORED_OBJECTS,
        TABLE_SNAPSHOTS,
        *EDIT_LOGS.values(),
    )
}


def conform_if_declared(name: str, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's declared schema. Undeclared tables, such as lookups, are returned unchanged."""
    return TABLES[name].conform(df) if name in TABLES else df
