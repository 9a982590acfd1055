"""Edit logs, the source of truth for branch state.

A branch's version of a table is the deduplicated base table with the branch's latest edit applied to each
row. Every operation that changes a branch, including a merge, appends edits to a log.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.combining import union_all
from shelfmark.operators.dedup import deduplicate_by_key
from shelfmark.operators.numbering import assign_dense_ids
from shelfmark.operators.versions import apply_edits, get_latest_edits
from shelfmark.session import map_in_parallel
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.inputs import Tables
from shelfmark.sources.schemas import (
    CATALOGUE_TABLES,
    EDIT_LOGS,
    METADATA_EDITS,
    TABLES,
    Table,
)

_WHOLE_ROW = "whole_row"


class Branch:
    """A view of the tables with one branch's edits applied. Tables not in `edited_tables` are returned unchanged."""

    def __init__(
        self,
        tables: Tables,
        name: str,
        edited_tables: Collection[Table] = CATALOGUE_TABLES,
    ):
        self._tables = tables
        self._name = name
        self._edited = edited_tables

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES.get(name)
        if table not in self._edited:
            return self._tables[name]
        return build_branch_version(
            table, self._tables[name], read_edit_log(self._tables, table), self._name
        )


def open_branch(tables: Tables, name: str) -> Branch:
    """Open a branch using the edit logs available in `tables`. Raise ValueError if no log contains the branch."""
    edited_tables = []
    for table in CATALOGUE_TABLES:
        with suppress(KeyError):
            read_edit_log(tables, table)
            edited_tables.append(table)
    known_branches = (
        list_edited_branches(tables, edited_tables) if edited_tables else []
    )
    if name not in known_branches:
        raise ValueError(
            f"the edit logs have no branch {name!r}, only {known_branches}"
        )
    return Branch(tables, name, edited_tables)


def get_identity_column(table: Table) -> str:
    """Return the column that matches edits to rows: the table's key, or the whole-row struct if it has no key."""
    return table.key or _WHOLE_ROW


def with_identity_column(table: Table, df: DataFrame) -> DataFrame:
    return df if table.key else df.withColumn(_WHOLE_ROW, F.struct(*table.columns))


def filter_by_branches(edits: DataFrame, *branches: str) -> DataFrame:
    return edits.filter(F.col("branch").isin(*branches))


def build_branch_version(
    table: Table, base: DataFrame, edits: DataFrame, branch: str
) -> DataFrame:
    key = get_identity_column(table)
    latest = get_latest_edits(
        with_identity_column(table, filter_by_branches(edits, branch)), key
    )
    return apply_edits(
        deduplicate_by_key(with_identity_column(table, base), key), latest, key
    ).select(*table.columns)


def get_edit_log_tables(tables: Iterable[Table]) -> list[Table]:
    return list(dict.fromkeys(EDIT_LOGS[table] for table in tables))


def read_edit_log(tables: Tables, table: Table) -> DataFrame:
    """Read the edits for one table. Rows with a null key in the shared metadata log are ignored."""
    edits = tables[EDIT_LOGS[table].name]
    if EDIT_LOGS[table] == METADATA_EDITS:
        edits = edits.filter(
            (F.col("table_name") == table.name) & F.col(table.key).isNotNull()
        )
    return edits.select(
        "edit_id", "branch", "committed_at", "is_delete", *table.columns
    )


def list_edited_branches(tables: Tables, edited_tables: Iterable[Table]) -> list[str]:
    """Return the branches with edits to any of `edited_tables`, sorted by code point."""
    branches = union_all(
        read_edit_log(tables, table).select("branch") for table in edited_tables
    ).distinct()
    return sorted(row.branch for row in branches.collect())


def build_edit_log_changes(
    catalogue: Catalogue, edits: Mapping[Table, DataFrame]
) -> list[Change]:
    """Build the changes that append edits (branch, is_delete and the table's columns) to their logs.

    Appended edits continue the log's id sequence and reuse its latest timestamp, so they take precedence over all
    stored edits but not over any edit made after that timestamp.
    """

    def build_append_change(log: Table) -> Change:
        max_id, max_ts = (
            catalogue.read(log)
            .agg(F.max("edit_id"), F.unix_micros(F.max("committed_at")))
            .first()
        )
        log_edits = (
            df.withColumn("table_name", F.lit(t.name))
            for t, df in edits.items()
            if EDIT_LOGS[t] == log
        )
        with_ids = assign_dense_ids(
            union_all(log_edits), max_id or 0, id_column="edit_id"
        )
        timestamped = with_ids.withColumn(
            "committed_at", F.timestamp_micros(F.lit(max_ts or 0))
        )
        return catalogue.appending(log, log.complete(timestamped))

    return map_in_parallel(
        catalogue.spark, build_append_change, get_edit_log_tables(edits)
    )
