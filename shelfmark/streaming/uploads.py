"""Streaming jobs that process object store uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.addresses import is_folder_marker
from shelfmark.functions.values import utc_day
from shelfmark.plans.common import open_catalogue, load_catalogue
from shelfmark.plans.importing.uploads import INBOX, build_new_assets
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.objects import filter_objects_by_prefix
from shelfmark.sources.schemas import ASSETS, Table
from shelfmark.streaming.replay import DEFAULT_BATCH_COUNT, replay
from shelfmark.streaming.sink import start_catalogue_sink
from shelfmark.streaming.state import DEFAULT_STATE_PARTITIONS, state_partition_conf

UPLOAD_VOLUME = Table(
    "upload_volume",
    "bucket string, day date, file_count bigint, total_bytes bigint, empty_files bigint, largest_bytes bigint",
)


def follow_uploads(
    objects: DataFrame,
    catalogue: Catalogue,
    *,
    bucket: str = INBOX,
    every: str | None = None,
) -> StreamingQuery:
    """Register each incoming media file as an asset. Asset ids are contiguous after every batch."""

    def build_changes(snapshot: Catalogue, batch_df: DataFrame) -> list[Change]:
        return [
            snapshot.appending(
                ASSETS,
                build_new_assets(batch_df.distinct(), snapshot.read(ASSETS), bucket),
            )
        ]

    catalogue.latest().create({ASSETS: None})
    object_names_df = filter_objects_by_prefix(objects, bucket).select(
        "bucket", "object_name"
    )
    return start_catalogue_sink(
        object_names_df, catalogue, f"uploads_{bucket}", build_changes, every
    )


def follow_upload_volume(
    objects: DataFrame, catalogue: Catalogue, *, every: str | None = None
) -> StreamingQuery:
    """Maintain upload_volume with a streaming aggregation that holds one state row per bucket and UTC day."""
    size = F.col("size_bytes")
    totals_df = (
        objects.filter(~is_folder_marker())
        .groupBy("bucket", utc_day("last_modified").alias("day"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
            F.count_if(size == 0).alias("empty_files"),
            F.max(size).alias("largest_bytes"),
        )
    )

    def build_changes(snapshot: Catalogue, all_totals_df: DataFrame) -> list[Change]:
        return [snapshot.replacing(UPLOAD_VOLUME, all_totals_df)]

    catalogue.latest().create({UPLOAD_VOLUME: None})
    settings = state_partition_conf(DEFAULT_STATE_PARTITIONS)
    return start_catalogue_sink(
        totals_df,
        catalogue,
        UPLOAD_VOLUME.name,
        build_changes,
        every,
        "complete",
        settings,
    )


def stream_register_assets(
    spark: SparkSession, data: Source, *, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Register streamed uploads, keeping ids contiguous across batches and restarts; return the new assets."""
    catalogue = load_catalogue(spark, data, None, ASSETS)
    initial_version = catalogue.version
    replay(_read_object_metadata(spark, data), follow_uploads, catalogue, deliveries)
    return (
        catalogue.latest()
        .added_since(initial_version, ASSETS)
        .select("uri", "asset_id", "data_name", "filename")
    )


def stream_upload_volume(
    spark: SparkSession, data: Source, *, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Count files, bytes and empty uploads per bucket and day as objects arrive; return the final totals."""
    catalogue = open_catalogue(spark, None)
    replay(
        _read_object_metadata(spark, data), follow_upload_volume, catalogue, deliveries
    )
    return catalogue.latest().read(UPLOAD_VOLUME)


def _read_object_metadata(spark: SparkSession, data: Source) -> DataFrame:
    return open_tables(spark, data)["stored_objects"].drop("content")
