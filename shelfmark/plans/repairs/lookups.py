"""Update and delete rows of a stored table based on a lookup table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import annotated_split
from shelfmark.operators import updating
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.links import explode_references
from shelfmark.operators.skew import join_skewed
from shelfmark.operators.updating import ColumnPairs
from shelfmark.plans.common import get_current_tables, open_catalogue
from shelfmark.session import run_in_parallel
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.inputs import Source
from shelfmark.sources.schemas import TABLES, Table
from shelfmark.sources.workspace import stage


def build_update_change(
    catalogue: Catalogue,
    table: Table,
    lookup: DataFrame,
    on: ColumnPairs,
    assign: ColumnPairs,
) -> Change:
    """Build a change that updates the `assign` columns of rows matching the lookup on the join keys in `on`.

    Both arguments map table columns to lookup columns. Only partitions with changed values are rewritten.
    Raises AmbiguousLookup if a row matches multiple lookup rows. The lookup is read three times, so stage it
    first if it is expensive to compute.
    """
    updating.require_unambiguous(catalogue.read(table), lookup, on)
    rows_to_update = updating.find_rows_to_update(
        _distinct_per_partition(catalogue, table, *on, *assign), lookup, on, assign
    )
    update = partial(
        updating.update_from_lookup,
        lookup=lookup,
        on=on,
        assign=assign,
        check=False,
        skewed=True,
    )
    return catalogue.rewriting(table, rows_to_update, update)


def build_delete_change(
    catalogue: Catalogue, table: Table, delete_keys: DataFrame
) -> Change:
    """Build a change that deletes rows matching `delete_keys` on all of its columns. Nulls never match."""
    if delete_keys.columns == [table.partition]:
        return catalogue.dropping(table, delete_keys.dropna())
    rows_to_delete = join_lookup(
        _distinct_per_partition(catalogue, table, *delete_keys.columns),
        delete_keys,
        delete_keys.columns,
        "left_semi",
    )
    return catalogue.rewriting(
        table,
        rows_to_delete,
        lambda df: join_skewed(df, delete_keys, delete_keys.columns, "left_anti"),
    )


def get_declared_splits(splits: DataFrame) -> DataFrame:
    """Return asset_id and split_name for assets with no conflicting splits, using annotation split names."""
    declarations = explode_references(splits, "asset_ids", "asset_id", "split_name")
    split_struct = F.struct(annotated_split(F.col("split_name")).alias("split_name"))
    per_asset = declarations.groupBy("asset_id").agg(
        F.min(split_struct).alias("lowest"), F.max(split_struct).alias("highest")
    )
    return per_asset.filter("lowest = highest").select("asset_id", "lowest.split_name")


def update_from_lookup(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "annotations",
    key: str = "asset_id",
    column: str = "split_name",
    lookup: str | None = None,
    lookup_key: str | None = None,
    lookup_column: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update one column of a stored table from a lookup by join key, and return the committed rows.

    `lookup` names any other table. `lookup_key` and `lookup_column` default to `key` and `column`.
    By default, each annotation is assigned the split declared for its asset.
    """
    catalogue = open_catalogue(spark, output)
    tables = get_current_tables(catalogue, data)
    if table in catalogue.tables():
        target = catalogue.declaration(table)
    else:
        target = TABLES.get(table) or Table(table, tables[table].schema.toDDL())
    source_df = tables[lookup or "splits"]
    _, lookup_df = run_in_parallel(
        spark,
        lambda: catalogue.create({target: tables[table]}),
        lambda: source_df if lookup else stage(get_declared_splits(source_df)),
    )
    on = {key: lookup_key or key}
    assign = {column: lookup_column or column}
    catalogue.commit(build_update_change(catalogue, target, lookup_df, on, assign))
    return catalogue.read(target).select(_deduplicate_names(target.key, key, column))


def _distinct_per_partition(
    catalogue: Catalogue, table: Table, *columns: str
) -> DataFrame:
    """Return the distinct column values per partition, which are enough to find the partitions to rewrite."""
    return (
        catalogue.read(table)
        .select(_deduplicate_names(table.partition, *columns))
        .distinct()
    )


def _deduplicate_names(*names: str | None) -> list[str]:
    return [name for name in dict.fromkeys(names) if name]
