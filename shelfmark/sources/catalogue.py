"""A set of partitioned Parquet tables with atomic multi-table commits.

    LOCATION/assets/write=ID/data_name=NAME/part-*.parquet
    LOCATION/_manifests/0000000003.json

Every change is an ordinary Spark write to a new `write=` folder, followed by a manifest that lists the
active partition folders. As a result, a job can read the table it is overwriting, an update rewrites only
the affected partitions, and a job that fails before committing leaves the catalogue unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmark.errors import MissingTable
from shelfmark.functions.addresses import (
    DIGEST_PARTITION,
    NULL_PARTITION,
    partition_name,
)
from shelfmark.operators.combining import union_all
from shelfmark.session import map_in_parallel
from shelfmark.sources.inputs import create_small_dataframe
from shelfmark.sources.locations import (
    Location,
    resolve_location,
    needs_ascii_names,
    unique_name,
)
from shelfmark.sources.manifests import latest_version, publish_manifest, read_manifest
from shelfmark.sources.schemas import Table

# Stores string partition values that can't be used as folder names.
_PARTITION_VALUE_COLUMN = "_partition_value"


@dataclass(frozen=True)
class Change:
    """Rows to add to a table and folders to remove from its manifest. Has no effect until committed."""

    table: Table
    rows: DataFrame | None = None
    retired: Sequence[str] = ()


class Catalogue:
    """The tables at `location`, as of the given version (the latest by default)."""

    def __init__(
        self, spark: SparkSession, location: str | Location, version: int | None = None
    ):
        self.spark = spark
        self.location = resolve_location(spark, location)
        self._log = self.location / "_manifests"
        self.version = latest_version(self._log) if version is None else version
        self._manifest = self._manifest_at(self.version)
        self._scans: dict[tuple, DataFrame] = {}

    def latest(self) -> Catalogue:
        """Return this catalogue at its latest version, including commits by other writers."""
        return Catalogue(self.spark, self.location)

    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def lacking(self, tables: Iterable[Table]) -> list[Table]:
        return [table for table in tables if table.name not in self._manifest["tables"]]

    def declaration(self, name: str) -> Table:
        self._require(name)
        return Table(**self._manifest["declarations"][name])

    def mark(self, name: str) -> int | None:
        """Return the last progress marker committed under this name, such as a streaming batch ID."""
        return self._manifest["marks"].get(name)

    def __getitem__(self, name: str) -> DataFrame:
        """Read any stored table by name, including quarantine tables and streaming outputs."""
        return self.read(self.declaration(name))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the returned DataFrame."""
        self._require(table.name)
        return self._scan(table, self.folders(table))

    def added_since(self, version: int, table: Table) -> DataFrame:
        """Return the rows appended or rewritten after `version`."""
        previous_folders = set(self._manifest_at(version)["tables"].get(table.name, ()))
        return self._scan(
            table,
            [
                folder
                for folder in self.folders(table)
                if folder not in previous_folders
            ],
        )

    def folders(self, table: Table) -> list[str]:
        """Return the table's active data folders, relative to the table root."""
        return self._manifest["tables"].get(table.name, [])

    def unused_folders(self, retain_last: int = 1) -> list[Location]:
        """Return the folders referenced only by versions older than the last `retain_last`.

        The library never deletes stored data. This tells the storage owner which folders are safe to delete.
        """
        if retain_last < 1:
            raise ValueError(f"retain_last must be 1 or more, not {retain_last}")
        expired, retained = set(), set()
        for version in range(1, self.version + 1):
            referenced = retained if version > self.version - retain_last else expired
            for name, folders in self._manifest_at(version)["tables"].items():
                referenced.update(f"{name}/{folder}" for folder in folders)
        return [self.location / folder for folder in sorted(expired - retained)]

    def appending(self, table: Table, df: DataFrame) -> Change:
        return Change(table, df)

    def replacing(self, table: Table, df: DataFrame | None) -> Change:
        return Change(table, df, self.folders(table))

    def dropping(self, table: Table, partitions: DataFrame) -> Change:
        """Build a change that drops the partitions whose values appear in `partitions`, without reading them."""
        return Change(table, None, self._folders_of(table, partitions))

    def rewriting(
        self,
        table: Table,
        affected: DataFrame,
        rewrite: Callable[[DataFrame], DataFrame],
    ) -> Change:
        """Build a change that applies `rewrite` only to the partitions containing an `affected` row.

        `rewrite` may update, delete and insert rows, and move them to any partition.
        """
        affected_folders = self._folders_of(table, affected)
        return Change(
            table, rewrite(self._scan(table, affected_folders)), affected_folders
        )

    def create(self, contents: Mapping[Table, DataFrame | None]) -> Catalogue:
        """Create and load the tables that don't exist yet. A value of None creates an empty table."""
        self.commit(
            *(Change(table, contents[table]) for table in self.lacking(contents))
        )
        return self

    def commit(self, *changes: Change, marks: Mapping[str, int] | None = None) -> None:
        """Write the changes, then publish them atomically with the progress markers in `marks`."""
        manifest = self._write_all(changes, marks or {})
        if manifest != self._manifest:
            publish_manifest(self._log, self.version + 1, manifest)
            self.version, self._manifest = self.version + 1, manifest
            self._scans.clear()

    def _require(self, name: str) -> None:
        if name not in self._manifest["tables"]:
            raise MissingTable(
                f"the catalogue at {self.location.url} has no table {name}"
            )

    def _manifest_at(self, version: int) -> dict:
        return (
            read_manifest(self._log, version)
            if version
            else {"tables": {}, "declarations": {}, "marks": {}}
        )

    def _write_all(self, changes: Sequence[Change], marks: Mapping[str, int]) -> dict:
        tables = dict(self._manifest["tables"])
        declarations = dict(self._manifest["declarations"])
        for change, new_folders in zip(
            changes, map_in_parallel(self.spark, self._write, changes)
        ):
            retained_folders = set(tables.get(change.table.name, ())) - set(
                change.retired
            )
            tables[change.table.name] = sorted(retained_folders.union(new_folders))
            declarations[change.table.name] = asdict(change.table)
        return {
            "tables": tables,
            "declarations": declarations,
            "marks": {**self._manifest["marks"], **marks},
        }

    def _write(self, change: Change) -> list[str]:
        if change.rows is None:
            return []
        table = change.table
        df = table.conform(change.rows)
        if table.key:
            null_key_error = F.raise_error(
                F.lit(f"{table.name}.{table.key} must not be null")
            )
            df = df.withColumn(table.key, F.coalesce(table.key, null_key_error))
        folder_name = unique_name(f"write=v{self.version + 1}")
        folder = self.location / table.name / folder_name
        if table.partition is None:
            df.write.parquet(folder.url)
            return [folder_name]
        if _has_string_partition(table):
            name = partition_name(
                table.partition, needs_ascii_names(self.spark, folder)
            )
            original_value = F.when(
                name.startswith(DIGEST_PARTITION), F.col(table.partition)
            )
            df = df.withColumns(
                {table.partition: name, _PARTITION_VALUE_COLUMN: original_value}
            )
        table.laid_out(df).write.partitionBy(table.partition).parquet(folder.url)
        return [f"{folder_name}/{partition}" for partition in folder.subfolders()]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], table.ddl)
        cache_key = (table, *folders)
        if cache_key not in self._scans:
            folder_groups = groupby(
                sorted(folders, key=_is_digest_partition), _is_digest_partition
            )
            self._scans[cache_key] = union_all(
                self._load(table, group, is_digest)
                for is_digest, group in folder_groups
            )
        return self._scans[cache_key]

    def _load(self, table: Table, folders: Iterable[str], is_digest: bool) -> DataFrame:
        root = self.location / table.name
        reader = self.spark.read.schema(
            f"{table.ddl}, {_PARTITION_VALUE_COLUMN} string"
        ).option("basePath", root.url)
        df = reader.parquet(*((root / folder).url for folder in folders))
        return (
            df.withColumn(table.partition, F.col(_PARTITION_VALUE_COLUMN))
            if is_digest
            else df
        ).select(*table.columns)

    def _folders_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the folders of the partitions present in `df`. Collects one value per partition to the driver."""
        if table.partition is None:
            return [] if df.isEmpty() else self.folders(table)
        partition_values = df.select(table.partition).distinct()
        name_exprs = [F.col(table.partition).cast("string")]
        if _has_string_partition(table):
            # Folders may have been written with and without a UTF-8 locale.
            name_exprs = [
                partition_name(table.partition, ascii_only)
                for ascii_only in (False, True)
            ]
        partition_names = {
            NULL_PARTITION if name is None else name
            for row in partition_values.select(name_exprs).collect()
            for name in row
        }
        return [
            folder
            for folder in self.folders(table)
            if unquote(folder.rpartition("=")[2]) in partition_names
        ]


def _has_string_partition(table: Table) -> bool:
    return table.schema[table.partition].dataType == StringType()


def _is_digest_partition(folder: str) -> bool:
    return f"={DIGEST_PARTITION}" in folder
