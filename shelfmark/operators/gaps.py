"""Gap detection for ID sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.combining import union_all
from shelfmark.operators.numbering import running_total
from shelfmark.sources.workspace import stage


def find_gaps(
    df: DataFrame, references_df: DataFrame, key: str, weight_column: str
) -> DataFrame:
    """Return first_id, last_id and missing_ids for each maximal range of IDs missing from `df`, from 0 to its max ID.

    The output `weight_column` is the total weight of the rows in `references_df` whose key falls in the gap.

    A single aggregation determines whether each ID and its predecessor exist, which identifies the gap
    boundaries. Only those boundaries and the dangling references are then sorted, avoiding a range join.
    """
    ids_df = df.filter(F.col(key) >= 0)
    marker_dfs = [
        ids_df.select(F.col(key).alias("id"), F.lit(True).alias("exists")),
        ids_df.select(
            F.try_add(key, F.lit(1)).alias("id"), F.lit(True).alias("follows")
        ),
        df.sparkSession.range(1).withColumn("follows", F.lit(True)),
        references_df.select(F.col(key).alias("id"), weight_column),
    ]
    per_id_df = (
        union_all(marker_dfs)
        .filter(F.col("id") >= 0)
        .groupBy("id")
        .agg(
            *((F.count(flag) > 0).alias(flag) for flag in ("exists", "follows")),
            F.sum(weight_column).alias(weight_column),
        )
    )
    exists = F.col("exists")
    previous_exists = F.col("follows")
    gap_markers_df = stage(per_id_df.filter(~(exists & previous_exists)))
    numbered_df = running_total(
        gap_markers_df, (previous_exists & ~exists).cast("int"), "gap_no", [], "id"
    )
    gaps_df = numbered_df.groupBy("gap_no").agg(
        F.min("id").alias("first_id"),
        (F.max(F.when(exists, F.col("id"))) - 1).alias("last_id"),
        F.coalesce(F.sum(F.when(~exists, F.col(weight_column))), F.lit(0)).alias(
            weight_column
        ),
    )
    # The open-ended range after the max ID is not a gap.
    missing_ids = (F.col("last_id") - F.col("first_id") + 1).alias("missing_ids")
    return gaps_df.filter(F.col("last_id").isNotNull()).select(
        "first_id", "last_id", missing_ids, weight_column
    )
