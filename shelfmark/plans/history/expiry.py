"""Retention for the snapshot and edit logs. Jobs prune the logs and list reclaimable files, but never delete files.

Ages are measured from the current time. Pass `now` to make reruns deterministic.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.links import explode_references
from shelfmark.operators.retention import (
    RETAIN_DAYS,
    RETAIN_LAST,
    RetentionPolicy,
    mark_expired,
)
from shelfmark.plans.common import MAIN, get_current_tables, open_catalogue
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.schemas import BRANCH_EDITS, TABLE_SNAPSHOTS
from shelfmark.sources.workspace import stage


def flag_expired_snapshots(snapshots: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Add an `expired` flag, applying the retention policy per table and branch."""
    return mark_expired(
        snapshots, ["table_name", "branch"], "committed_at", "snapshot_id", policy
    )


def find_reclaimable_files(snapshots: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Return data_file, snapshot_count and last_used for files referenced only by expired snapshots."""
    file_refs = explode_references(
        flag_expired_snapshots(snapshots, policy),
        "data_files",
        "data_file",
        "committed_at",
        "expired",
    )
    file_stats = file_refs.groupBy("data_file").agg(
        F.count("*").alias("snapshot_count"),
        F.max("committed_at").alias("last_used"),
        F.bool_and("expired").alias("is_free"),
    )
    return file_stats.filter("is_free").drop("is_free")


def summarize_expiry(
    snapshots: DataFrame, branch: str, policy: RetentionPolicy
) -> DataFrame:
    """Return snapshots_expired, snapshots_retained, oldest_retained and files_freed per table_name on the branch.

    Other branches retain all their snapshots, and therefore their files. A reclaimable file shared by several
    tables is attributed to the table whose name sorts first.
    """
    on_branch = F.col("branch") == branch
    is_expired = F.col("expired")
    flagged = flag_expired_snapshots(snapshots.filter(on_branch), policy)
    all_snapshots = flagged.unionByName(
        snapshots.filter(~on_branch).withColumn("expired", F.lit(False))
    )
    reclaimable_files = (
        explode_references(
            all_snapshots, "data_files", "data_file", "table_name", "expired"
        )
        .groupBy("data_file")
        .agg(
            F.min("table_name").alias("table_name"),
            F.bool_and(is_expired).alias("is_free"),
        )
        .filter("is_free")
    )
    return (
        union_all([flagged, reclaimable_files])
        .groupBy("table_name")
        .agg(
            F.count_if(is_expired).alias("snapshots_expired"),
            F.count_if(~is_expired).alias("snapshots_retained"),
            F.min(F.when(~is_expired, F.col("committed_at"))).alias("oldest_retained"),
            F.count("data_file").alias("files_freed"),
        )
    )


def find_expired_edits(edits: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Return edit_id, branch, asset_id and committed_at of expired edits, applying retention per asset and branch."""
    versions = edits.select("edit_id", "branch", "asset_id", "committed_at").distinct()
    flagged = mark_expired(
        versions, ["asset_id", "branch"], "committed_at", "edit_id", policy
    )
    return flagged.filter("expired").drop("expired")


def expire_snapshots(
    spark: SparkSession,
    data: Source,
    *,
    branch: str = MAIN,
    tables: Names | None = None,
    now: datetime | None = None,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
    output: str | None = None,
) -> DataFrame:
    """Remove a branch's expired snapshots from the stored log; return each evaluated snapshot's `expired` flag.

    If `tables` is given (as namespace.table names), only snapshots of those tables are evaluated.
    """
    catalogue = open_catalogue(spark, output)
    snapshots = get_current_tables(catalogue, data)["table_snapshots"]
    in_scope = F.col("branch") == branch
    if tables is not None:
        in_scope &= F.col("table_name").isin(as_list(tables))
    flagged = stage(
        flag_expired_snapshots(
            snapshots.filter(in_scope),
            _build_retention_policy(now, retain_days, retain_last),
        )
    )
    retained = (
        flagged.filter("NOT expired")
        .drop("expired")
        .unionByName(snapshots.filter(~in_scope))
    )
    catalogue.commit(catalogue.replacing(TABLE_SNAPSHOTS, retained))
    return flagged.select("snapshot_id", "table_name", "committed_at", "expired")


def retention_summary(
    spark: SparkSession,
    data: Source,
    *,
    branch: str = MAIN,
    now: datetime | None = None,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
) -> DataFrame:
    """Summarize a dry run of expire_snapshots per table: snapshot counts, reclaimable files and time travel limit."""
    snapshots = open_tables(spark, data)["table_snapshots"]
    return summarize_expiry(
        snapshots, branch, _build_retention_policy(now, retain_days, retain_last)
    )


def expired_data_files(
    spark: SparkSession,
    data: Source,
    *,
    now: datetime | None = None,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
) -> DataFrame:
    """List reclaimable data files: those not referenced by a retained snapshot on any branch."""
    return find_reclaimable_files(
        open_tables(spark, data)["table_snapshots"],
        _build_retention_policy(now, retain_days, retain_last),
    )


def expire_row_versions(
    spark: SparkSession,
    data: Source,
    *,
    now: datetime | None = None,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
    output: str | None = None,
) -> DataFrame:
    """Remove expired and duplicate edits from the stored edit log, and return the expired edits."""
    catalogue = open_catalogue(spark, output)
    edits = get_current_tables(catalogue, data)["branch_edits"]
    expired = stage(
        find_expired_edits(
            edits, _build_retention_policy(now, retain_days, retain_last)
        )
    )
    retained = join_lookup(
        edits.dropDuplicates(["edit_id"]),
        expired.select("edit_id"),
        "edit_id",
        "left_anti",
    )
    catalogue.commit(catalogue.replacing(BRANCH_EDITS, retained))
    return expired


def _build_retention_policy(
    now: datetime | None, retain_days: int, retain_last: int
) -> RetentionPolicy:
    return RetentionPolicy(now or datetime.now(UTC), retain_days, retain_last)
