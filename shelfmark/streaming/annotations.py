"""Streaming jobs that ingest and count annotations.

A duplicate can arrive arbitrarily late, so these jobs keep every annotation_id in Spark's state store
instead of rescanning the stored annotations for each micro-batch. Unless `assets` is provided, each batch reads
the catalogue's current assets. `state_partitions` defaults to the session's shuffle partition count and is
fixed when a stream first starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.annotations import is_unlabelled
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.skew import join_skewed
from shelfmark.operators.vocabulary import flag_unknown
from shelfmark.plans.common import build_asset_lookup, open_catalogue
from shelfmark.plans.loading.screening import get_quarantine_table
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, Table
from shelfmark.sources.workspace import stage
from shelfmark.streaming.replay import DEFAULT_BATCH_COUNT, replay
from shelfmark.streaming.sink import start_catalogue_sink
from shelfmark.streaming.state import (
    deduplicate_stream,
    estimate_state_partitions,
    rocksdb_state_conf,
)

QUARANTINE = get_quarantine_table(ANNOTATIONS)
SPLIT_COUNTS = Table(
    "split_counts",
    "data_name string, split_name string, annotation_count bigint, asset_count bigint, unlabelled_count bigint",
)

_COUNT_COLUMNS = ("annotation_count", "asset_count", "unlabelled_count")


def follow_annotations(
    annotations: DataFrame,
    catalogue: Catalogue,
    *,
    assets: DataFrame | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate by annotation_id and append to annotations, quarantining rows with a null or unknown asset."""

    def build_changes(snapshot: Catalogue, batch_df: DataFrame) -> list[Change]:
        # A stateful stream's session has adaptive query execution (AQE) disabled, but the join below relies on it.
        flagged_df = flag_unknown(
            stage(batch_df, snapshot.spark),
            "asset_id",
            _known(assets, snapshot),
            "asset_id",
            "is_unknown",
        )
        is_rejected = F.col("asset_id").isNull() | F.col("is_unknown")
        rejected_df = flagged_df.filter(is_rejected).withColumn(
            "verdict", F.lit("unknown_asset")
        )
        return [
            snapshot.appending(
                ANNOTATIONS, ANNOTATIONS.complete(flagged_df.filter(~is_rejected))
            ),
            snapshot.appending(QUARANTINE, QUARANTINE.complete(rejected_df)),
        ]

    catalogue.latest().create({ANNOTATIONS: None, QUARANTINE: None})
    deduplicated_df = annotations.dropDuplicates(["annotation_id"])
    settings = rocksdb_state_conf(annotations.sparkSession, state_partitions)
    return start_catalogue_sink(
        deduplicated_df,
        catalogue,
        ANNOTATIONS.name,
        build_changes,
        every,
        settings=settings,
    )


def follow_split_counts(
    annotations: DataFrame,
    catalogue: Catalogue,
    *,
    assets: DataFrame | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain split_counts: the number of annotations, assets and unlabelled annotations per dataset and split.

    Each input row is exploded into two: one for the annotation and one, with a null annotation_id, for its asset
    and split. Both are deduplicated across batches, so each batch's counts can be added to the stored totals.
    """
    exploded_df = (
        annotations.filter(F.col("asset_id").isNotNull())
        .withColumn("annotation_id", F.explode(F.array("annotation_id", F.lit(None))))
        .select(
            "annotation_id",
            "asset_id",
            "split_name",
            is_unlabelled().alias("is_unlabelled"),
        )
    )
    is_annotation = F.col("annotation_id").isNotNull()
    conditions = (is_annotation, ~is_annotation, is_annotation & F.col("is_unlabelled"))
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    ]

    def build_changes(snapshot: Catalogue, batch_df: DataFrame) -> list[Change]:
        # Staging consumes the whole batch, as the state store requires, even if the other side of the join is empty.
        per_asset_df = stage(
            batch_df.groupBy("asset_id", "split_name").agg(*count_exprs), snapshot.spark
        )
        increments_df = join_lookup(
            per_asset_df,
            build_asset_lookup(_known(assets, snapshot), "data_name"),
            "asset_id",
            "inner",
        )
        by_split = union_all([snapshot.read(SPLIT_COUNTS), increments_df]).groupBy(
            "data_name", "split_name"
        )
        return [
            snapshot.replacing(
                SPLIT_COUNTS,
                by_split.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
            )
        ]

    catalogue.latest().create({SPLIT_COUNTS: None})
    deduplicated_df = deduplicate_stream(
        exploded_df, ["annotation_id", "asset_id", "split_name"]
    )
    settings = rocksdb_state_conf(annotations.sparkSession, state_partitions)
    return start_catalogue_sink(
        deduplicated_df,
        catalogue,
        SPLIT_COUNTS.name,
        build_changes,
        every,
        settings=settings,
    )


def stream_load_annotations(
    spark: SparkSession, data: Source, *, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Ingest annotations exactly once, quarantining those without a known asset; return each row's destination."""
    inputs = open_tables(spark, data)
    catalogue = _replay_into_scratch_catalogue(
        follow_annotations, inputs["annotations"], inputs["assets"], deliveries
    )
    destinations_df = union_all(
        catalogue.read(table).select(
            "annotation_id", F.lit(destination).alias("destination"), "asset_id"
        )
        for destination, table in (("table", ANNOTATIONS), ("quarantine", QUARANTINE))
    )
    return join_skewed(
        destinations_df, build_asset_lookup(inputs["assets"], "data_name"), "asset_id"
    )


def stream_split_counts(
    spark: SparkSession, data: Source, *, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Incrementally update each dataset's split sizes from the annotation stream and return the final counts."""
    inputs = open_tables(spark, data)
    labels_df = inputs["annotations"].drop("geometry")
    return _replay_into_scratch_catalogue(
        follow_split_counts, labels_df, inputs["assets"], deliveries
    ).read(SPLIT_COUNTS)


def _replay_into_scratch_catalogue(
    start_query: Callable, annotations: DataFrame, assets: DataFrame, deliveries: int
) -> Catalogue:
    """Replay all annotations through `start_query` into a new scratch catalogue and return its latest version."""
    catalogue = open_catalogue(annotations.sparkSession, None)
    consumer = partial(
        start_query,
        assets=assets,
        state_partitions=estimate_state_partitions(annotations),
    )
    replay(annotations, consumer, catalogue, deliveries)
    return catalogue.latest()


def _known(assets: DataFrame | None, snapshot: Catalogue) -> DataFrame:
    return snapshot.read(ASSETS) if assets is None else assets
