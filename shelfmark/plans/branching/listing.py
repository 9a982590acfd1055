"""List branches and the tables on each branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.inputs import Source, open_tables


def get_table_heads(snapshots: DataFrame) -> DataFrame:
    """Return snapshot_count and the latest snapshot's id, last_commit and file_count per branch and table_name."""
    file_count = F.size(F.array_distinct(F.array_compact("data_files"))).alias(
        "file_count"
    )
    head = F.struct(
        F.col("committed_at").alias("last_commit"),
        F.col("snapshot_id").alias("current_snapshot_id"),
    )
    return (
        snapshots.groupBy("branch", "table_name")
        .agg(
            F.count("*").alias("snapshot_count"),
            F.max(head.withField("file_count", file_count)).alias("head"),
        )
        .select("branch", "table_name", "snapshot_count", "head.*")
    )


def describe_branches(snapshots: DataFrame, edits: DataFrame) -> DataFrame:
    """Return table, snapshot, distinct edit and edited asset counts, plus last_commit, per branch in either log."""
    snapshot_stats = (
        get_table_heads(snapshots)
        .groupBy("branch")
        .agg(
            F.count("*").alias("table_count"),
            F.sum("snapshot_count").alias("snapshot_count"),
            F.max("last_commit").alias("last_snapshot"),
        )
    )
    distinct_edits = edits.select(
        "edit_id", "branch", "asset_id", "committed_at"
    ).distinct()
    edit_stats = distinct_edits.groupBy("branch").agg(
        F.count("*").alias("edit_count"),
        F.count_distinct("asset_id").alias("edited_assets"),
        F.max("committed_at").alias("last_edit"),
    )
    stats = snapshot_stats.join(edit_stats, "branch", "full").fillna(0)
    return stats.withColumn(
        "last_commit", F.greatest("last_snapshot", "last_edit")
    ).drop("last_snapshot", "last_edit")


def list_branches(spark: SparkSession, data: Source) -> DataFrame:
    """List every branch with its size and last commit, to assess merge impact and identify stale branches."""
    inputs = open_tables(spark, data)
    return describe_branches(inputs["table_snapshots"], inputs["branch_edits"])


def branch_tables(
    spark: SparkSession, data: Source, *, branch: str | None = None
) -> DataFrame:
    """List the tables in all namespaces with their current snapshots, optionally filtered to one branch."""
    snapshots = open_tables(spark, data)["table_snapshots"]
    heads = get_table_heads(
        snapshots if branch is None else snapshots.filter(F.col("branch") == branch)
    )
    namespace = F.regexp_extract("table_name", r"(?s)(.*)\.", 1).alias("namespace")
    return heads.select("branch", namespace, *heads.drop("branch").columns)
