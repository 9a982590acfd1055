"""Streaming upserts from the edit log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.combining import join_lookup
from shelfmark.operators.versions import get_latest_edits
from shelfmark.plans.common import open_catalogue
from shelfmark.sources.catalogue import Catalogue, Change
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import BRANCH_EDITS
from shelfmark.sources.workspace import stage
from shelfmark.streaming.replay import DEFAULT_BATCH_COUNT, replay
from shelfmark.streaming.sink import start_catalogue_sink

# Each `block` partition holds one branch's edits for a range of this many consecutive asset ids.
IDS_PER_BLOCK = 10_000_000
LATEST_EDITS = replace(
    BRANCH_EDITS,
    name="winning_edits",
    ddl=f"{BRANCH_EDITS.ddl}, block string",
    partition="block",
    few_partitions=False,
)

_EDIT_KEY = ["asset_id", "branch"]


def follow_edits(
    edits: DataFrame, catalogue: Catalogue, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest edit for each asset and branch into winning_edits.

    Deletes are kept as tombstones so that a late-arriving edit can't restore a deleted row. Each batch rewrites
    only the affected partitions and re-ranks only the stored edits whose keys appear in the batch.
    """

    def build_changes(snapshot: Catalogue, batch_df: DataFrame) -> list[Change]:
        partition_key = F.concat_ws(
            "-", F.expr(f"asset_id div {IDS_PER_BLOCK}"), "branch"
        )
        updates_df = stage(
            get_latest_edits(batch_df, "asset_id").withColumn("block", partition_key),
            snapshot.spark,
        )
        keys_df = updates_df.select(*_EDIT_KEY)

        def upsert(existing_df: DataFrame) -> DataFrame:
            candidates_df = join_lookup(
                existing_df, keys_df, _EDIT_KEY, "left_semi"
            ).unionByName(updates_df)
            unchanged_df = join_lookup(existing_df, keys_df, _EDIT_KEY, "left_anti")
            return unchanged_df.unionByName(get_latest_edits(candidates_df, "asset_id"))

        return [snapshot.rewriting(LATEST_EDITS, updates_df, upsert)]

    catalogue.latest().create({LATEST_EDITS: None})
    return start_catalogue_sink(
        edits, catalogue, LATEST_EDITS.name, build_changes, every
    )


def stream_apply_edits(
    spark: SparkSession, data: Source, *, deliveries: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Stream the edit log, handling late and duplicate edits, and return the latest edit per asset and branch."""
    catalogue = open_catalogue(spark, None)
    replay(
        open_tables(spark, data)["branch_edits"], follow_edits, catalogue, deliveries
    )
    return (
        catalogue.latest()
        .read(LATEST_EDITS)
        .select(
            "branch",
            "asset_id",
            "edit_id",
            "committed_at",
            "is_delete",
            "data_name",
            "uri",
            "location",
        )
    )
