"""Check referential integrity and find unreferenced rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import links
from shelfmark.operators.combining import union_all
from shelfmark.plans.common import ALL_LINKS, DEPENDENCY_LINKS, prepend_literal_columns
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import TABLES


def dangling_references(spark: SparkSession, data: Source) -> DataFrame:
    """Check every foreign key in the catalogue and list the values missing from the referenced table."""
    inputs = open_tables(spark, data)
    return union_all(
        links.find_dangling_references(inputs, fk).select(
            F.lit(f"{fk.source}.{fk.column}").alias("source_column"),
            F.col("value").cast("string").alias("missing_value"),
            "row_count",
        )
        for fk in ALL_LINKS
    )


def unreferenced_rows(spark: SparkSession, data: Source) -> DataFrame:
    """List unreferenced assets, datasets, categories, sensors and licences."""
    inputs = open_tables(spark, data)

    def find_unreferenced_ids(table: str) -> DataFrame:
        df = links.unreferenced_rows(inputs, table, DEPENDENCY_LINKS)
        return prepend_literal_columns(
            df.select(F.col(TABLES[table].key).alias("row_id")).distinct(),
            table_name=table,
        )

    return union_all(
        map(find_unreferenced_ids, dict.fromkeys(fk.target for fk in DEPENDENCY_LINKS))
    )
