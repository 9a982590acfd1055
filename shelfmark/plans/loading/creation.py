"""Create the nine catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.combining import union_all
from shelfmark.plans.common import prepend_literal_columns, open_catalogue
from shelfmark.session import map_in_parallel
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.namespaces import Namespace
from shelfmark.sources.schemas import CATALOGUE_TABLES, Table


def read_validated_inputs(spark: SparkSession, data: Source) -> dict[Table, DataFrame]:
    """Read the input for each catalogue table. Raises SchemaMismatch if its columns or types don't match the schema."""
    inputs = open_tables(spark, data, check_schemas=True)
    conformed = map_in_parallel(
        spark, lambda table: table.conform(inputs[table.name]), CATALOGUE_TABLES
    )
    return dict(zip(CATALOGUE_TABLES, conformed))


def count_rows_per_partition(stored_tables: Tables, table: Table) -> DataFrame:
    """Return table_name, partition_value as a string (null if null, empty or unpartitioned) and row_count."""
    partition_value = F.col(table.partition) if table.partition else F.lit(None)
    partitions = stored_tables[table.name].groupBy(
        F.nullif(partition_value.cast("string"), F.lit("")).alias("partition_value")
    )
    return prepend_literal_columns(
        partitions.agg(F.count("*").alias("row_count")), table_name=table.name
    )


def create_catalogue(
    spark: SparkSession,
    data: Source,
    *,
    empty: bool = False,
    namespace: str | None = None,
    table_format: str = "parquet",
    output: str | None = None,
) -> DataFrame:
    """Create and load the nine catalogue tables, and return the row count of each partition.

    Input schemas are validated before anything is written, and existing tables are left unchanged.
    If `empty` is True, no input is read. If `namespace` is given, the tables are created in that Spark catalog
    database using `table_format`, instead of at `output`.
    """
    if namespace and output:
        raise ValueError(
            "the tables go either into a namespace or to an output folder, not both"
        )
    table_data = (
        dict.fromkeys(CATALOGUE_TABLES) if empty else read_validated_inputs(spark, data)
    )
    if namespace:
        stored_tables = Namespace(spark, namespace).create(table_data, table_format)
    else:
        stored_tables = open_catalogue(spark, output).create(table_data)
    return union_all(
        map_in_parallel(
            spark,
            lambda table: count_rows_per_partition(stored_tables, table),
            CATALOGUE_TABLES,
        )
    )
