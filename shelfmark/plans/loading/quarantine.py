"""Reprocess quarantined rows after their missing references are loaded or their dataset name is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.updating import update_from_lookup
from shelfmark.plans.common import get_current_tables, open_catalogue
from shelfmark.plans.loading.screening import (
    VERDICT_OK,
    load_validated_rows,
    get_quarantine_table,
    validate_rows,
)
from shelfmark.plans.repairs.datasets import resolve_names
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, Table
from shelfmark.sources.workspace import stage

VERDICT_ID_TAKEN = "id_taken"

# Process assets first, since releasing an asset may make its annotations valid.
VALIDATED_TABLES = (ASSETS, ANNOTATIONS)


def reprocess_quarantine(
    catalogue: Catalogue, table: Table, references: Tables
) -> DataFrame:
    """Revalidate a table's quarantined rows and move the valid ones into the table in a single commit.

    For assets, misspelled dataset names are corrected first. A row whose id already exists in the table stays
    quarantined as 'id_taken'. Returns table_name, row_key, old_verdict and verdict for every reprocessed row.
    """
    quarantine = get_quarantine_table(table)
    quarantined = catalogue.read(quarantine).withColumnRenamed("verdict", "old_verdict")
    if table == ASSETS:
        quarantined = _normalize_dataset_names(quarantined, references["dataset_info"])
    existing_keys = (
        catalogue.read(table)
        .select(table.key)
        .distinct()
        .withColumn("is_taken", F.lit(True))
    )
    verdict = F.when(F.col("is_taken"), VERDICT_ID_TAKEN).otherwise(F.col("verdict"))
    validated = stage(
        join_lookup(
            validate_rows(table, quarantined, references), existing_keys, table.key
        ).withColumn("verdict", verdict)
    )
    is_valid = F.col("verdict") == VERDICT_OK
    catalogue.commit(
        catalogue.appending(table, table.complete(validated.filter(is_valid))),
        catalogue.replacing(
            quarantine, quarantine.complete(validated.filter(~is_valid))
        ),
    )
    row_key = F.col(table.key).cast("string").alias("row_key")
    return validated.select(
        F.lit(table.name).alias("table_name"), row_key, "old_verdict", "verdict"
    )


def retry_quarantined(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Release quarantined assets, then annotations, that now pass validation; return the old and new verdicts.

    Rows are validated against the catalogue's tables, falling back to the input for missing tables. A table that
    has no quarantine yet is first loaded from the input.
    """
    inputs = open_tables(spark, data)
    catalogue = open_catalogue(spark, output)
    references = get_current_tables(catalogue, inputs)
    for table in VALIDATED_TABLES:
        if catalogue.lacking([get_quarantine_table(table)]):
            load_validated_rows(
                catalogue, table, validate_rows(table, inputs[table.name], references)
            )
    return union_all(
        [
            reprocess_quarantine(catalogue, table, references)
            for table in VALIDATED_TABLES
        ]
    )


def _normalize_dataset_names(assets: DataFrame, dataset_info: DataFrame) -> DataFrame:
    """Correct dataset names that differ from a registered name only in case or leading/trailing spaces."""
    resolved = resolve_names(
        assets.select(F.col("data_name").alias("name")), dataset_info
    )
    corrections = stage(resolved.filter(F.col("status") == "fixed"))
    return update_from_lookup(
        assets,
        corrections,
        {"data_name": "name"},
        {"data_name": "listed_name"},
        check=False,
    )
