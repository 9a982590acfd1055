"""Replay a static table through a streaming job to inspect the job's output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.workspace import scratch_folder

DEFAULT_BATCH_COUNT = 3

StreamConsumer = Callable[[DataFrame, Catalogue], StreamingQuery]


def replay(
    df: DataFrame,
    start_query: StreamConsumer,
    catalogue: Catalogue,
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Split `df` into `deliveries` batches and move them one at a time into a file stream's landing directory.

    The query stops after each batch and resumes from its checkpoint for the next. Rows are assigned to batches
    at random, so they arrive out of order and duplicates can land in different batches.
    """
    if deliveries < 1:
        raise ValueError(f"deliveries must be 1 or more, not {deliveries}")
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "replay")
    staging_dir = replay_dir / "waiting"
    landing_dir = (replay_dir / "landing").make_folder()
    df.withColumn("delivery", F.floor(F.rand(0) * deliveries)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir.url)
    stream_df = spark.readStream.schema(df.schema).parquet(
        landing_dir.url, recursiveFileLookup=True
    )
    for batch_index in range(deliveries):
        batch_dir = staging_dir / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(landing_dir / str(batch_index))
        start_query(stream_df, catalogue).awaitTermination()
