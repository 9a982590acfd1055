"""Usage reports by dataset, sensor and organization.

Annotations are pre-aggregated per asset before any join, so heavily annotated assets don't cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.values import utc_month
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.dedup import keep_one_per_key
from shelfmark.operators.links import explode_references
from shelfmark.plans.common import (
    count_annotations,
    build_asset_lookup,
    get_latest_datasets,
    build_file_lookup,
)
from shelfmark.sources.inputs import Source, Tables, open_tables

_DATASET_COUNTS = (
    "asset_count",
    "annotated_assets",
    "annotation_count",
    "category_count",
    "stored_bytes",
)


def summarize_datasets(tables: Tables, objects: DataFrame) -> DataFrame:
    """Return one row per dataset name in dataset_info or assets, with its licence, counts and capture period."""
    assets = tables["assets"].filter(F.col("data_name").isNotNull())
    license_names = tables["licenses"].select(
        "license_id", F.col("name").alias("license_name")
    )
    datasets = join_lookup(
        get_latest_datasets(tables["dataset_info"]), license_names, "license_id"
    )
    asset_stats = (
        build_asset_lookup(assets, "data_name", "timestamp")
        .groupBy("data_name")
        .agg(
            F.count("*").alias("asset_count"),
            F.min("timestamp").alias("first_capture"),
            F.max("timestamp").alias("last_capture"),
        )
    )
    label_counts = count_annotations(tables["annotations"], "asset_id", "category_id")
    annotation_stats = (
        join_lookup(
            label_counts, build_asset_lookup(assets, "data_name"), "asset_id", "inner"
        )
        .groupBy("data_name")
        .agg(
            F.count_distinct("asset_id").alias("annotated_assets"),
            F.sum("annotation_count").alias("annotation_count"),
            F.count_distinct("category_id").alias("category_count"),
        )
    )
    uris = assets.select("data_name", "uri").distinct()
    files = join_lookup(uris, build_file_lookup(objects, "size_bytes"), "uri", "inner")
    storage_stats = files.groupBy("data_name").agg(
        F.sum("size_bytes").alias("stored_bytes")
    )

    combined_stats = union_all(
        [
            datasets.select("data_name", "dataset_id", "license_name"),
            asset_stats,
            annotation_stats,
            storage_stats,
        ]
    )
    columns = (
        "dataset_id",
        "license_name",
        *_DATASET_COUNTS,
        "first_capture",
        "last_capture",
    )
    return (
        combined_stats.groupBy("data_name")
        .agg(*(F.max(name).alias(name) for name in columns))
        .fillna(0, _DATASET_COUNTS)
    )


def count_sensor_usage(tables: Tables) -> DataFrame:
    """Return asset, dataset and annotation counts and the last capture time per sensor, including unused sensors."""
    assets = build_asset_lookup(tables["assets"], "sensor_id", "data_name", "timestamp")
    assets_with_counts = assets.join(
        count_annotations(tables["annotations"], "asset_id"), "asset_id", "left"
    )
    sensor_refs = explode_references(
        assets_with_counts,
        "sensor_id",
        "sensor_id",
        "data_name",
        "timestamp",
        "annotation_count",
    )
    usage = sensor_refs.groupBy("sensor_id").agg(
        F.count("*").alias("asset_count"),
        F.count_distinct("data_name").alias("dataset_count"),
        F.sum("annotation_count").alias("annotation_count"),
        F.max("timestamp").alias("last_capture"),
    )
    return (
        tables["sensors"]
        .select("sensor_id", "type")
        .join(usage, "sensor_id", "left")
        .fillna(0)
    )


def count_imports(import_user: DataFrame, annotate_user: DataFrame) -> DataFrame:
    """Aggregate imports, users and datasets per organization and month. Duplicate usernames use the lowest user_id."""
    accounts = keep_one_per_key(annotate_user, "username", ["user_id"]).select(
        "username", "organization"
    )
    imports = join_lookup(import_user.distinct(), accounts, "username")
    return imports.groupBy("organization", utc_month("import_time").alias("month")).agg(
        F.count("*").alias("import_count"),
        F.count_distinct("username").alias("user_count"),
        F.sort_array(F.collect_set("dataset_name")).alias("datasets"),
    )


def dataset_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Summarize each dataset: licence, assets, annotations, categories, bytes and capture period."""
    inputs = open_tables(spark, data)
    return summarize_datasets(inputs, inputs["stored_objects"])


def sensor_usage(spark: SparkSession, data: Source) -> DataFrame:
    """Report usage per sensor, to assess the impact of a calibration change."""
    return count_sensor_usage(open_tables(spark, data))


def import_activity(spark: SparkSession, data: Source) -> DataFrame:
    """Report the imports of each organization by month, with the users and datasets involved."""
    inputs = open_tables(spark, data)
    return count_imports(inputs["import_user"], inputs["annotate_user"])
