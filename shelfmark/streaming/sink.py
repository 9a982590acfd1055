"""Exactly-once streaming sink for a catalogue."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmark.session import changed_settings
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.workspace import short_lived_scratch

BatchChanges = Callable[[Catalogue, DataFrame], Iterable[Change]]

_query_start_lock = threading.Lock()


def start_catalogue_sink(
    stream_df: DataFrame,
    catalogue: Catalogue,
    stream_name: str,
    build_changes: BatchChanges,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that atomically commits each micro-batch's changes with its batch id.

    Spark may replay the last batch after a restart; checking the committed batch id makes the write idempotent.
    The checkpoint is stored inside the catalogue to keep the two in sync. `settings` apply only to this query.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = catalogue.latest()
        last_batch_id = snapshot.mark(stream_name)
        if last_batch_id is not None and batch_id <= last_batch_id:
            # The batch is already committed, but stateful operators must still process it to update their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_scratch():
                snapshot.commit(
                    *build_changes(snapshot, batch_df), marks={stream_name: batch_id}
                )

    writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies its session's settings when it starts.
    with _query_start_lock, changed_settings(stream_df.sparkSession, settings or {}):
        return writer.start(
            checkpointLocation=(catalogue.location / "_streams" / stream_name).url
        )
