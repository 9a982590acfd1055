"""Read and write versioned JSON exports.

    FOLDER/_manifests/0000000002.json     points to the current version and holds its table metadata
    FOLDER/v2-ID/assets/part-*.json       one JSON object per line

Exporting to the same folder again atomically replaces the export once the new version is fully written.
The previous version and its archives are then deleted if this process wrote them. Output from other runs is
never deleted: it is logged in a warning, and `Export.superseded` lists it for the storage owner to clean up.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmark.errors import IncompleteExport, MissingTable
from shelfmark.functions.json_text import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    json_columns,
    json_record,
)
from shelfmark.operators.combining import union_all
from shelfmark.session import map_in_parallel
from shelfmark.sources.inputs import create_small_dataframe
from shelfmark.sources.locations import Location, resolve_location, unique_name
from shelfmark.sources.manifests import latest_version, publish_manifest, read_manifest
from shelfmark.sources.schemas import Table

logger = logging.getLogger(__name__)

# In a per-dataset export, the metadata table that describes the other tables in a dataset's folder.
CONTENTS = "contents"

# Each table in the JSON document is written as three pieces: its name, its first row and its remaining rows.
_PIECES_PER_TABLE = 3

# Folders created and published by this process, keyed by export root URL.
_own_folders: dict[str, list[Location]] = {}


@dataclass
class Export:
    """One version of an export. `tables` maps each table name to its row_count and kept_columns.

    `archives` is the URL of the folder containing its zip archives, if any.
    """

    spark: SparkSession
    root: Location
    version: int
    edition: str
    tables: dict[str, dict] = field(default_factory=dict)
    archives: str | None = None
    _made: list[Location] = field(default_factory=list)

    @classmethod
    def begin(cls, spark: SparkSession, folder: str | Location) -> Export:
        """Start a new version, which is not visible to readers until it is published."""
        root = resolve_location(spark, folder)
        version = latest_version(root / "_manifests") + 1
        edition = unique_name(f"v{version}")
        return cls(spark, root, version, edition, _made=[root / edition])

    @classmethod
    def open(cls, spark: SparkSession, folder: str | Location) -> Export:
        """The current edition, or one dataset's folder of a per-dataset export."""
        root = resolve_location(spark, folder)
        if (contents_folder := root / f"table={CONTENTS}").exists():
            table_metadata = (
                json.loads(line.value)
                for line in spark.read.text(contents_folder.url).collect()
            )
            return cls(
                spark, root, 0, "", {table["table"]: table for table in table_metadata}
            )
        version = latest_version(root / "_manifests")
        if not version:
            raise MissingTable(f"there is no finished export at {root.url}")
        return cls(spark, root, version, **_manifest(root, version))

    @property
    def folder(self) -> Location:
        return self.root / self.edition if self.edition else self.root

    def put_archives_in(self, folder: Location) -> None:
        """Set the archive folder for this version. Call this before writing anything to that folder."""
        self.archives = folder.url
        if not folder.exists():
            self._made.append(folder)

    def publish(self) -> None:
        # Use a relative path for archives under the export root so that the export can be moved.
        archives = self.archives and self.archives.replace(f"{self.root.url}/", "./", 1)
        manifest = {
            "edition": self.edition,
            "tables": self.tables,
            "archives": archives,
        }
        publish_manifest(self.root / "_manifests", self.version, manifest)
        for folder in _own_folders.get(self.root.url, ()):
            if folder.url == self.archives:
                self._made.append(folder)
            elif folder.exists():
                folder.remove_folder()
        _own_folders[self.root.url] = self._made
        if stale_urls := [folder.url for folder in self.superseded()]:
            logger.warning(
                "earlier runs left folders that are no part of this export; remove them: %s",
                stale_urls,
            )

    def superseded(self) -> list[Location]:
        """Return the data and archive folders of previous versions that still exist."""
        manifests = [
            _manifest(self.root, version) for version in range(1, self.version)
        ]
        urls = {
            url
            for manifest in manifests
            for url in ((self.root / manifest["edition"]).url, manifest.get("archives"))
        }
        folders = (
            resolve_location(self.spark, url)
            for url in sorted(urls - {None, self.archives})
        )
        return [folder for folder in folders if folder.exists()]

    def write_lines(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each table as UTF-8 JSON Lines to a folder named after it."""

        def write_table(name: str) -> None:
            json_df = tables[name].select(*json_columns(tables[name].schema))
            json_df.write.options(**WRITE_OPTIONS).json((self.folder / name).url)

        map_in_parallel(
            self.spark, write_table, [name for name, df in tables.items() if df.columns]
        )
        for name, df in tables.items():
            self.tables.setdefault(name, {"kept_columns": df.columns})

    def lines(self, name: str) -> DataFrame:
        """Read a table's raw JSON lines into the `value` column."""
        if not self._has_files(name):
            return create_small_dataframe(self.spark, [], "value string")
        return self.spark.read.text(self._folder_of(name).url)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its full schema. A malformed record fails the job that reads it."""
        if not self._has_files(table.name):
            return create_small_dataframe(self.spark, [], table.ddl)
        return (
            self.spark.read.schema(table.ddl)
            .options(**READ_OPTIONS)
            .json(self._folder_of(table.name).url)
        )

    def require_complete(self) -> None:
        """Raise IncompleteExport if the row counts in the files differ from those recorded at write time."""
        expected_counts = {
            name: table["row_count"]
            for name, table in self.tables.items()
            if table.get("row_count")
        }
        if not expected_counts:
            return
        records_df = union_all(
            self.lines(name).select(F.lit(name).alias("name"))
            for name in expected_counts
        )
        actual_counts = dict(records_df.groupBy("name").count().collect())
        if actual_counts != expected_counts:
            raise IncompleteExport(
                f"{self.folder.url} should hold the records {expected_counts}, but holds {actual_counts}"
            )

    def write_document(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Write one JSON object mapping table names to row arrays, in pieces, and return each table's row count.

        Every row except the first in its array is prefixed with a comma, so tasks can write in any order.
        """
        start_pieces = {
            name: index * _PIECES_PER_TABLE for index, name in enumerate(tables)
        }
        fragments = [
            (piece, ("]," if piece else "{") + json.dumps(name) + ":[")
            for name, piece in start_pieces.items()
        ]
        fragments.append((len(tables) * _PIECES_PER_TABLE, "]}"))

        def write_tail(name: str) -> tuple[str | None, int]:
            return _write_json_array_tail(
                tables[name], self._piece(start_pieces[name] + 2)
            )

        results = dict(zip(tables, map_in_parallel(self.spark, write_tail, tables)))
        fragments += [
            (start_pieces[name] + 1, first)
            for name, (first, row_count) in results.items()
            if row_count
        ]
        fragments_df = create_small_dataframe(
            self.spark,
            [(f"{piece:04d}", text) for piece, text in fragments],
            "piece string, text string",
        )
        fragments_df.write.mode("append").partitionBy("piece").text(
            (self.folder / "document").url
        )
        return {name: row_count for name, (_, row_count) in results.items()}

    def document_files(self) -> list[Location]:
        """Return the `document/piece=*/part-*` files in name order. Concatenating them produces the document."""
        pieces = [
            self.folder / "document" / name
            for name in (self.folder / "document").subfolders()
        ]
        return [piece / name for piece in pieces for name in piece.data_files()]

    def document_records(self, name: str) -> DataFrame:
        """Read a table's raw JSON records from the document's pieces into the `value` column."""
        start_piece = list(self.tables).index(name) * _PIECES_PER_TABLE
        pieces = [
            self._piece(start_piece + offset) for offset in range(1, _PIECES_PER_TABLE)
        ]
        if not (urls := [piece.url for piece in pieces if piece.exists()]):
            return create_small_dataframe(self.spark, [], "value string")
        return self.spark.read.text(urls).select(
            F.ltrim("value", F.lit(",")).alias("value")
        )

    def _piece(self, number: int) -> Location:
        return self.folder / "document" / f"piece={number:04d}"

    def _folder_of(self, name: str) -> Location:
        return self.folder / self.tables[name].get("folder", name)

    def _has_files(self, name: str) -> bool:
        return name in self.tables and bool(self.tables[name]["kept_columns"])


def _write_json_array_tail(rows: DataFrame, folder: Location) -> tuple[str | None, int]:
    """Write all records except the first, each prefixed with a comma. Return the first record and the total count.

    The first record is identified by its text rather than its position, so the records need not be materialized.
    """
    records_df = (
        rows.select(json_record(rows.schema).alias("text")) if rows.columns else None
    )
    if records_df is None or (first_row := records_df.first()) is None:
        return None, 0
    differs = F.col("text") != first_row.text
    metrics = Observation()
    observed_df = records_df.observe(
        metrics,
        F.count_if(differs).alias("others"),
        F.count_if(~differs).alias("copies"),
    )
    observed_df.filter(differs).select(F.concat(F.lit(","), "text")).write.text(
        folder.url
    )
    if duplicate_count := max(metrics.get["copies"] - 1, 0):
        duplicates_df = rows.sparkSession.range(duplicate_count).select(
            F.lit(f",{first_row.text}").alias("text")
        )
        duplicates_df.write.mode("append").text(folder.url)
    return first_row.text, 1 + duplicate_count + metrics.get["others"]


def _manifest(root: Location, version: int) -> dict:
    manifest = read_manifest(root / "_manifests", version)
    if (manifest.get("archives") or "").startswith("./"):
        manifest["archives"] = (root / manifest["archives"].removeprefix("./")).url
    return manifest
