"""Write a self-contained export for every public dataset in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import partition_name
from shelfmark.functions.json_text import partial_json_record
from shelfmark.functions.nested import dotted, leaf_paths
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.links import reference_closure, semi_extract
from shelfmark.operators.pruning import count_non_null
from shelfmark.operators.skew import join_skewed
from shelfmark.plans.common import (
    EXPORT_LINKS,
    build_asset_lookup,
    get_latest_datasets,
    prepend_literal_columns,
)
from shelfmark.sources.exports import CONTENTS, Export
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.locations import Location, needs_ascii_names
from shelfmark.sources.schemas import TABLES
from shelfmark.sources.workspace import output_folder, stage


def export_datasets(
    tables: Tables, datasets: DataFrame, folder: str | Location
) -> DataFrame:
    """Write JSON Lines partitioned as `dataset=NAME/table=NAME/` for each data_name in `datasets`.

    All-null columns are dropped per dataset. The dataset name is propagated through the joins, so the number of
    Spark jobs is independent of the number of datasets. Each dataset's folder stores its own metadata in the
    `contents` table, so it can be distributed and restored independently. A name that isn't a valid folder name is
    replaced by its hash, and the `datasets` listing maps dataset names to folder names. Returns data_name,
    table_name, row_count and leaf_count.
    """
    asset_datasets = semi_extract(
        build_asset_lookup(tables["assets"], "data_name"), datasets, "data_name"
    )
    selected = join_skewed(
        tables["annotations"],
        asset_datasets.withColumnRenamed("data_name", "dataset"),
        "asset_id",
        "inner",
    )
    related = reference_closure(
        "annotations",
        stage(selected),
        tables,
        EXPORT_LINKS,
        scope=["dataset"],
        hold=stage,
    )
    profiles = stage(
        union_all(
            prepend_literal_columns(
                count_non_null(df, "dataset", leaf_paths(TABLES[name].schema)),
                table=name,
            )
            for name, df in related.items()
        )
    )
    records = union_all(
        _build_data_records(name, related[name], profiles).union(
            _build_contents_records(name, profiles)
        )
        for name in related
    )
    export = Export.begin(records.sparkSession, folder)
    folder_name = partition_name(
        "dataset", needs_ascii_names(export.spark, export.folder)
    )
    records = records.withColumn("dataset", folder_name)
    records.hint("rebalance", "dataset", "table").write.partitionBy(
        "dataset", "table"
    ).text(export.folder.url)
    name_mapping = profiles.select(
        F.col("dataset").alias("data_name"), folder_name.alias("dataset")
    ).distinct()
    export.write_lines({"datasets": name_mapping})
    export.publish()
    return profiles.select(
        F.col("dataset").alias("data_name"),
        F.col("table").alias("table_name"),
        "row_count",
        F.size(F.array_remove("filled", 0)).alias("leaf_count"),
    )


def export_per_dataset(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Export every dataset whose latest version is public, dropping all-null columns per dataset."""
    inputs = open_tables(spark, data)
    public_datasets = get_latest_datasets(inputs["dataset_info"]).filter("is_public")
    return export_datasets(
        inputs, public_datasets, output_folder(spark, output, "export")
    )


def _build_data_records(
    table_name: str, df: DataFrame, profiles: DataFrame
) -> DataFrame:
    profiled = join_lookup(
        df,
        profiles.filter(F.col("table") == table_name).select(
            "dataset", "table", "filled"
        ),
        "dataset",
    )
    record = partial_json_record(TABLES[table_name].schema, F.col("filled"))
    return profiled.select("dataset", "table", record.alias("record"))


def _build_contents_records(table_name: str, profiles: DataFrame) -> DataFrame:
    """Build one metadata record per dataset for the given table."""
    leaf_columns = F.lit(
        [dotted(path) for path in leaf_paths(TABLES[table_name].schema)]
    )
    kept_columns = F.filter(
        leaf_columns, lambda _, index: F.get("filled", index) > 0
    ).alias("kept_columns")
    folder = F.lit(f"table={table_name}").alias("folder")
    metadata = F.struct(
        F.col("dataset").alias("data_name"), "table", folder, "row_count", kept_columns
    )
    return profiles.filter(F.col("table") == table_name).select(
        "dataset", F.lit(CONTENTS), F.to_json(metadata)
    )
