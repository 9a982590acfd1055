"""Catalogue tables stored in a Spark catalog, in any table format that it supports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.errors import MissingTable
from shelfmark.functions.columns import all_of, quoted
from shelfmark.operators.updating import ColumnPairs
from shelfmark.session import map_in_parallel
from shelfmark.sources.inputs import create_small_dataframe
from shelfmark.sources.schemas import Table, conform_if_declared


class Namespace:
    """The tables in `database` or `catalog.database`. 32-bit ids are widened to 64 bits on read."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._parts = name.split(".")

    def tables(self) -> list[str]:
        tables_df = self._spark.sql(f"SHOW TABLES IN {quoted(*self._parts)}").filter(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables_df.collect())

    def __getitem__(self, name: str) -> DataFrame:
        if not self._spark.catalog.tableExists(self._identifier(name)):
            raise MissingTable(f"there is no table {self._identifier(name)}")
        return conform_if_declared(name, self._spark.table(self._identifier(name)))

    def create(
        self,
        table_data: Mapping[Table, DataFrame | None],
        table_format: str = "parquet",
    ) -> Namespace:
        """Create and load any missing tables with their declared partitioning. None creates an empty table."""

        def create_table(table: Table) -> None:
            df = table_data[table]
            df = (
                create_small_dataframe(self._spark, [], table.ddl)
                if df is None
                else table.conform(df)
            )
            table.laid_out(df).write.saveAsTable(
                self._identifier(table.name),
                format=table_format,
                mode="ignore",
                partitionBy=table.partition,
            )

        self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(*self._parts)}")
        map_in_parallel(self._spark, create_table, table_data)
        return self

    def update_from_lookup(
        self, name: str, lookup: DataFrame, on: ColumnPairs, assign: ColumnPairs
    ) -> None:
        """Update a table in place with MERGE INTO. The table format must support it; plain Parquet doesn't.

        `on` maps the table's join keys to lookup columns, and `assign` does the same for the columns to update.
        """
        condition = all_of(
            F.col(quoted(name, key)) == F.col(quoted("lookup", source))
            for key, source in on.items()
        )
        updates = {
            column: F.col(quoted("lookup", source)) for column, source in assign.items()
        }
        lookup.alias("lookup").mergeInto(
            self._identifier(name), condition
        ).whenMatched().update(updates).merge()

    def _identifier(self, table_name: str) -> str:
        return quoted(*self._parts, table_name)
