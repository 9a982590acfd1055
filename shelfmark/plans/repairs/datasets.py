"""Dataset-level repairs: name correction, cascading deletes and import log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import first_matching_rule
from shelfmark.functions.values import normalize_text
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.links import explode_references, semi_extract
from shelfmark.plans.common import (
    MAIN,
    build_asset_lookup,
    get_latest_datasets,
    get_current_tables,
    load_catalogue,
)
from shelfmark.plans.repairs.lookups import build_delete_change, build_update_change
from shelfmark.session import map_in_parallel
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source
from shelfmark.sources.schemas import (
    ANNOTATIONS,
    ASSETS,
    DATASET_INFO,
    IMPORT_USER,
    SPLITS,
    Table,
)
from shelfmark.sources.workspace import stage

# Tables that reference a dataset by name, mapped to the referencing column.
DATASET_NAME_COLUMNS = {ASSETS: "data_name", IMPORT_USER: "dataset_name"}
DATASET_TABLES = (DATASET_INFO, ASSETS, ANNOTATIONS, SPLITS, IMPORT_USER)


def resolve_names(names: DataFrame, dataset_info: DataFrame) -> DataFrame:
    """Return each distinct `name` with its `status` ('listed', 'fixed' or 'unresolved') and, if fixed, listed_name.

    A name is fixed if exactly one registered name differs from it only in case or leading/trailing spaces.
    """
    registered_names = explode_references(dataset_info, "data_name", "name").distinct()
    by_normalized_name = registered_names.groupBy(normalize_text("name").alias("form"))
    candidates = by_normalized_name.agg(
        F.min("name").alias("only"), F.count("*").alias("count")
    )
    matched = join_lookup(
        names.distinct(), registered_names.withColumn("is_listed", F.lit(True)), "name"
    )
    matched = join_lookup(
        matched.withColumn("form", normalize_text("name")), candidates, "form"
    )
    status = first_matching_rule(
        {"listed": F.col("is_listed"), "fixed": F.col("count") == 1}, "unresolved"
    )
    return matched.select(
        "name",
        status.alias("status"),
        F.when(status == "fixed", F.col("only")).alias("listed_name"),
    )


def correct_names(catalogue: Catalogue, dataset_info: DataFrame) -> DataFrame:
    """Correct misspelled dataset names in assets and the import log, and return the result of `resolve_names`."""
    referenced_names = union_all(
        explode_references(catalogue.read(table), column, "name")
        for table, column in DATASET_NAME_COLUMNS.items()
    )
    resolved = stage(resolve_names(referenced_names, dataset_info))
    corrections = resolved.filter(F.col("status") == "fixed")

    def build_name_update(table: Table):
        column = DATASET_NAME_COLUMNS[table]
        return build_update_change(
            catalogue, table, corrections, {column: "name"}, {column: "listed_name"}
        )

    catalogue.commit(
        *map_in_parallel(catalogue.spark, build_name_update, DATASET_NAME_COLUMNS)
    )
    return resolved


def delete_datasets(catalogue: Catalogue, names: DataFrame) -> None:
    """Delete the datasets whose data_name is in `names`, cascading to assets, annotations, splits and log rows.

    Three of the five tables are partitioned by dataset, so their partitions are dropped without a rewrite.
    """
    names = stage(names.select("data_name").distinct())
    delete_keys = {
        DATASET_INFO: names,
        ASSETS: names,
        ANNOTATIONS: stage(
            build_asset_lookup(semi_extract(catalogue.read(ASSETS), names, "data_name"))
        ),
        SPLITS: semi_extract(catalogue.read(DATASET_INFO), names, "data_name").select(
            "dataset_id"
        ),
        IMPORT_USER: names.toDF("dataset_name"),
    }
    catalogue.commit(
        *map_in_parallel(
            catalogue.spark,
            lambda table: build_delete_change(catalogue, table, delete_keys[table]),
            delete_keys,
        )
    )


def compact_import_log(import_user: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one log row per dataset, with its first import's user and time, and its latest import or edit time."""
    user = F.col("username")
    import_time = F.col("import_time")
    imports = import_user.select(
        "dataset_name",
        # Structs are compared field by field; the isNull flags sort nulls last.
        F.struct(import_time.isNull(), import_time, user.isNull(), user).alias(
            "first_import"
        ),
        F.greatest(import_time, "last_updated_time").alias("touched"),
    )
    upserts = edits.filter("NOT is_delete").selectExpr(
        "data_name AS dataset_name", "committed_at AS touched"
    )
    return (
        union_all([imports, upserts])
        .filter(F.col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(
            F.min("first_import").alias("first_import"),
            F.max("touched").alias("last_updated_time"),
        )
        .select(
            "dataset_name",
            "first_import.username",
            "first_import.import_time",
            "last_updated_time",
        )
    )


def fix_dataset_names(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Replace misspelled dataset names with the registered ones, and return each asset's old and new data_name."""
    catalogue = load_catalogue(spark, data, output, ASSETS, IMPORT_USER)
    before = build_asset_lookup(catalogue.read(ASSETS), "data_name").toDF(
        "asset_id", "old_data_name"
    )
    resolved = correct_names(
        catalogue, get_current_tables(catalogue, data)["dataset_info"]
    )
    before_and_after = before.join(
        build_asset_lookup(catalogue.read(ASSETS), "data_name"), "asset_id"
    )
    statuses = resolved.select(F.col("name").alias("old_data_name"), "status")
    return join_lookup(before_and_after, statuses, "old_data_name").fillna(
        {"status": "unresolved"}
    )


def withdraw_datasets(
    spark: SparkSession,
    data: Source,
    *,
    status: str = "draft",
    output: str | None = None,
) -> DataFrame:
    """Cascade-delete datasets whose latest version has `status`; return deleted and remaining row counts per table."""
    catalogue = load_catalogue(spark, data, output, *DATASET_TABLES)

    def count_table_rows(is_after: bool) -> list[DataFrame]:
        is_after_column = F.lit(is_after).alias("is_after")
        return [
            catalogue.read(table).agg(
                F.lit(table.name).alias("table_name"),
                is_after_column,
                F.count("*").alias("rows"),
            )
            for table in DATASET_TABLES
        ]

    counts_before = count_table_rows(False)
    delete_datasets(
        catalogue,
        get_latest_datasets(catalogue.read(DATASET_INFO)).filter(
            F.col("status") == status
        ),
    )
    rows_before = F.min_by("rows", "is_after")
    rows_after = F.max_by("rows", "is_after")
    counts_by_table = union_all(counts_before + count_table_rows(True)).groupBy(
        "table_name"
    )
    return counts_by_table.agg(
        (rows_before - rows_after).alias("rows_deleted"), rows_after.alias("rows_left")
    )


def refresh_import_log(
    spark: SparkSession, data: Source, *, branch: str = MAIN, output: str | None = None
) -> DataFrame:
    """Compact the stored import log to one row per dataset, and update it from a branch's edits."""
    catalogue = load_catalogue(spark, data, output, IMPORT_USER)
    edits = get_current_tables(catalogue, data)["branch_edits"].filter(
        F.col("branch") == branch
    )
    catalogue.commit(
        catalogue.replacing(
            IMPORT_USER, compact_import_log(catalogue.read(IMPORT_USER), edits)
        )
    )
    return catalogue.read(IMPORT_USER).select(
        "dataset_name", "username", "import_time", "last_updated_time"
    )
