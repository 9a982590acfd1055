"""Validate and load raw rows: valid rows go to the target table, invalid rows to quarantine with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import is_address
from shelfmark.functions.annotations import (
    ANNOTATION_TYPES,
    GEOMETRY_MEMBERS,
    is_unlabelled,
)
from shelfmark.functions.columns import any_of, first_matching_rule
from shelfmark.operators.combining import union_all
from shelfmark.operators.dedup import deduplicate_by_key
from shelfmark.operators.vocabulary import flag_unknown, flag_unknown_elements
from shelfmark.plans.common import get_current_tables, open_catalogue
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, Table

VERDICT_OK = "ok"

# Required measurement columns for each source_type.
REQUIRED_MEASURES = {
    "image": ("width", "height", "depth"),
    "video": ("width", "height", "depth", "duration", "frame_rate"),
    "point_cloud": ("point_count",),
}


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table, which stores a table's rejected rows unchanged with their `verdict`."""
    return Table(
        f"quarantined_{table.name}", f"{table.ddl}, verdict string", key=table.key
    )


def validate_annotations(
    annotations: DataFrame, assets: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add a `verdict` column with the first validation rule each annotation fails, or 'ok'."""
    flagged = flag_unknown(
        annotations, "asset_id", assets, "asset_id", "asset_is_unknown"
    )
    flagged = flag_unknown(
        flagged, "category_id", categories, "category_id", "label_is_unknown"
    )
    flagged = flag_unknown_elements(
        flagged, "category_ids", categories, "category_id", "list_has_unknown"
    )
    annotation_type = F.col("annotation_type")
    has_geometry = {
        type_name: F.col(f"geometry.{field}").isNotNull()
        for type_name, field in GEOMETRY_MEMBERS.items()
    }
    rules = {
        "unknown_type": annotation_type.isNull()
        | ~annotation_type.isin(*ANNOTATION_TYPES),
        "unknown_asset": F.col("asset_id").isNull() | F.col("asset_is_unknown"),
        "no_category": is_unlabelled(),
        "unknown_category": F.col("label_is_unknown") | F.col("list_has_unknown"),
        "missing_geometry": any_of(
            (annotation_type == type_name) & ~is_set
            for type_name, is_set in has_geometry.items()
        ),
        "extra_geometry": any_of(
            (annotation_type != type_name) & is_set
            for type_name, is_set in has_geometry.items()
        ),
    }
    return flagged.select(
        *annotations.columns, first_matching_rule(rules, VERDICT_OK).alias("verdict")
    )


def validate_assets(
    assets: DataFrame, dataset_info: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Add a `verdict` column with the first validation rule each asset fails, or 'ok'."""
    flagged = flag_unknown(
        assets, "data_name", dataset_info, "data_name", "dataset_is_unknown"
    )
    flagged = flag_unknown_elements(
        flagged, "sensor_id", sensors, "sensor_id", "list_has_unknown"
    )
    source_type = F.col("source_type")
    rules = {
        "missing_field": any_of(
            _is_empty(name) for name in ("data_name", "filename", "uri")
        ),
        "bad_uri": ~is_address("uri"),
        "unknown_dataset": F.col("dataset_is_unknown"),
        "unknown_type": source_type.isNull() | ~source_type.isin(*REQUIRED_MEASURES),
        "bad_measure": any_of(
            (source_type == type_name) & any_of(map(_is_invalid_measure, measures))
            for type_name, measures in REQUIRED_MEASURES.items()
        ),
        "unknown_sensor": F.col("list_has_unknown"),
    }
    return flagged.select(
        *assets.columns, first_matching_rule(rules, VERDICT_OK).alias("verdict")
    )


def validate_rows(table: Table, df: DataFrame, references: Tables) -> DataFrame:
    """Add a `verdict` column to assets or annotations, checking their foreign keys against `references`."""
    if table == ASSETS:
        return validate_assets(df, references["dataset_info"], references["sensors"])
    return validate_annotations(df, references["assets"], references["categories"])


def load_validated_rows(
    catalogue: Catalogue, table: Table, validated: DataFrame
) -> None:
    """Append rows to the table or its quarantine, deduplicated by key. Keys already in either are skipped."""
    quarantine = get_quarantine_table(table)
    existing_keys = [
        catalogue.read(target).select(table.key)
        for target in (table, quarantine)
        if catalogue.folders(target)
    ]

    def get_new_rows(df: DataFrame) -> DataFrame:
        df = deduplicate_by_key(df, table.key)
        return (
            df.join(union_all(existing_keys).distinct(), table.key, "left_anti")
            if existing_keys
            else df
        )

    is_valid = F.col("verdict") == VERDICT_OK
    catalogue.commit(
        catalogue.appending(
            table, get_new_rows(validated.filter(is_valid).drop("verdict"))
        ),
        catalogue.appending(quarantine, get_new_rows(validated.filter(~is_valid))),
    )


def read_verdicts(catalogue: Catalogue, table: Table) -> DataFrame:
    """Return the key and verdict of every row in the table and its quarantine."""
    valid_rows = catalogue.read(table).select(
        table.key, F.lit(VERDICT_OK).alias("verdict")
    )
    return valid_rows.unionByName(
        catalogue.read(get_quarantine_table(table)).select(table.key, "verdict")
    )


def load_annotations_checked(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Load raw annotations, quarantining those with an invalid type, asset, label or geometry; return the verdicts."""
    return _validate_and_load(
        open_catalogue(spark, output), ANNOTATIONS, open_tables(spark, data)
    )


def load_assets_checked(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Load raw assets, quarantining those with invalid fields, URIs or references; return the verdicts."""
    return _validate_and_load(
        open_catalogue(spark, output), ASSETS, open_tables(spark, data)
    )


def _validate_and_load(catalogue: Catalogue, table: Table, inputs: Tables) -> DataFrame:
    load_validated_rows(
        catalogue,
        table,
        validate_rows(table, inputs[table.name], get_current_tables(catalogue, inputs)),
    )
    return read_verdicts(catalogue, table)


def _is_empty(name: str) -> Column:
    return F.coalesce(name, F.lit("")) == ""


def _is_invalid_measure(name: str) -> Column:
    return F.isnan(name) | (F.coalesce(name, F.lit(0)) <= 0)
