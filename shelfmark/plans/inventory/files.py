"""List stored files and compute their sizes. These jobs never read file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import (
    build_object_uri,
    base_name,
    enclosing_folders,
    is_folder_marker,
    parent_folder,
)
from shelfmark.functions.columns import first_matching_rule
from shelfmark.functions.values import megabytes
from shelfmark.operators.combining import union_all
from shelfmark.operators.links import explode_references
from shelfmark.plans.common import build_file_lookup
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.objects import list_folder, filter_objects_by_prefix


def describe_files(objects: DataFrame) -> DataFrame:
    """Return file_path, file_name, size_mb and last_modified for each object."""
    return objects.select(
        build_object_uri().alias("file_path"),
        base_name("object_name").alias("file_name"),
        megabytes(F.col("size_bytes")).alias("size_mb"),
        "last_modified",
    )


def measure_folders(objects: DataFrame) -> DataFrame:
    """Compute the file count and total size of every folder, including subfolders. The bucket root is the folder ''.

    Files are pre-aggregated by parent folder, so only one row per folder is rolled up to its ancestors.
    """
    aggregations = [
        F.sum("file_count").alias("file_count"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    ]
    return (
        objects.filter(~is_folder_marker())
        .withColumns({"file_count": F.lit(1), "total_bytes": F.col("size_bytes")})
        .groupBy("bucket", parent_folder("object_name").alias("folder"))
        .agg(*aggregations)
        .withColumn("folder", F.explode(enclosing_folders("folder")))
        .groupBy("bucket", "folder")
        .agg(*aggregations)
        .withColumn("size_mb", megabytes(F.col("total_bytes")))
        .select(
            "bucket", "folder", "file_count", "total_bytes", "size_mb", "last_modified"
        )
    )


def reconcile(
    assets: DataFrame, annotations: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return uri, finding, reference_count and size_bytes for each URI classified as 'missing', 'orphan' or 'empty'."""
    references = [
        explode_references(assets, "uri", "uri", "asset_id").distinct(),
        explode_references(
            annotations, "geometry.file_ref.uri", "uri", "annotation_id"
        ).distinct(),
    ]
    files = build_file_lookup(objects.filter(~is_folder_marker()), "size_bytes")
    uri_stats = (
        union_all(
            [
                files,
                *(
                    df.select("uri", F.lit(True).alias("is_mention"))
                    for df in references
                ),
            ]
        )
        .groupBy("uri")
        .agg(
            F.count("is_mention").alias("reference_count"),
            F.max("size_bytes").alias("size_bytes"),
        )
    )
    size = F.col("size_bytes")
    rules = {
        "missing": size.isNull(),
        "orphan": F.col("reference_count") == 0,
        "empty": size == 0,
    }
    finding = first_matching_rule(rules)
    return uri_stats.select(
        "uri", finding.alias("finding"), "reference_count", size
    ).filter("finding IS NOT NULL")


def file_inventory(
    spark: SparkSession,
    data: Source,
    *,
    bucket: str = "media",
    prefix: str = "",
    folder: str | None = None,
) -> DataFrame:
    """Recursively list a bucket's objects under a prefix. If `folder` is given, treat that directory as the bucket."""
    if folder is not None:
        return describe_files(list_folder(spark, folder, bucket, prefix))
    return describe_files(
        filter_objects_by_prefix(
            open_tables(spark, data)["stored_objects"], bucket, prefix
        )
    )


def folder_sizes(spark: SparkSession, data: Source) -> DataFrame:
    """Return the file count and size in megabytes of every object store folder, including subfolders."""
    return measure_folders(open_tables(spark, data)["stored_objects"])


def store_reconciliation(spark: SparkSession, data: Source) -> DataFrame:
    """Reconcile the catalogue's file references with the object store; list missing, empty and orphaned files."""
    inputs = open_tables(spark, data)
    return reconcile(inputs["assets"], inputs["annotations"], inputs["stored_objects"])
