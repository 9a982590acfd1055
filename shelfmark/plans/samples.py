"""Job wrappers with fixed timestamps and offsets that match the sample catalogues and each job's SQL."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark import jobs
from shelfmark.sources.inputs import Source

# The logs of the sample catalogues end on this day.
NOW = datetime(2025, 7, 1, 9, 30, tzinfo=UTC)


def expire_snapshots(spark: SparkSession, data: Source) -> DataFrame:
    return jobs.expire_snapshots(spark, data, now=NOW)


def retention_summary(spark: SparkSession, data: Source) -> DataFrame:
    return jobs.retention_summary(spark, data, now=NOW)


def expired_data_files(spark: SparkSession, data: Source) -> DataFrame:
    return jobs.expired_data_files(spark, data, now=NOW)


def expire_row_versions(spark: SparkSession, data: Source) -> DataFrame:
    return jobs.expire_row_versions(spark, data, now=NOW)


def assets_as_of(spark: SparkSession, data: Source) -> DataFrame:
    return jobs.assets_as_of(spark, data, moment=datetime(2025, 6, 16, tzinfo=UTC))


def assign_dense_ids(spark: SparkSession, data: Source) -> DataFrame:
    return jobs.assign_dense_ids(
        spark,
        data,
        order_by="asset_id",
        columns=["annotation_id", "asset_id"],
        start=3_000_000_000,
    )


def read_page(spark: SparkSession, data: Source) -> DataFrame:
    return jobs.read_page(spark, data, page=3)


def read_page_after(spark: SparkSession, data: Source) -> DataFrame:
    columns = ["asset_id", "timestamp", "data_name", "uri"]
    return jobs.read_page_after(
        spark,
        data,
        order_by="timestamp",
        after=["2024-06-01T00:00:00Z", "0"],
        columns=columns,
    )
