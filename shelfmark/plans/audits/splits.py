"""Validate declared dataset splits and detect asset leakage between splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import SPLIT_NAMES, listed_split
from shelfmark.functions.values import list_length
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.links import explode_references
from shelfmark.plans.common import build_asset_lookup
from shelfmark.sources.inputs import Source, open_tables

# One bit per split, so an asset's splits can be aggregated into a single integer bitmask.
_SPLIT_BITS = {name: 1 << index for index, name in enumerate(sorted(SPLIT_NAMES))}


def audit_split_lists(
    splits: DataFrame, assets: DataFrame, dataset_info: DataFrame
) -> DataFrame:
    """Count lists, count mismatches, and distinct, unknown and out-of-dataset members per dataset_id and split_name."""
    split_keys = ["dataset_id", "split_name"]
    count_checks = splits.select(
        *split_keys,
        F.col("count").eqNullSafe(list_length("asset_ids")).alias("count_fits"),
    )
    members = explode_references(
        splits, "asset_ids", "asset_id", *split_keys
    ).distinct()
    members = join_lookup(
        members,
        build_asset_lookup(assets, "data_name").withColumn("is_known", F.lit(True)),
        "asset_id",
    )
    dataset_names = dataset_info.select(
        "dataset_id", F.col("data_name").alias("own_name")
    )
    members = join_lookup(members, dataset_names, "dataset_id")
    is_same_dataset = F.coalesce(F.col("data_name") == F.col("own_name"), F.lit(False))
    return (
        union_all([count_checks, members])
        .groupBy(*split_keys)
        .agg(
            F.count("count_fits").alias("list_count"),
            F.count_if(~F.col("count_fits")).alias("miscounted_lists"),
            F.count("asset_id").alias("members"),
            (F.count("asset_id") - F.count("is_known")).alias("unknown_members"),
            F.count_if(F.col("is_known") & ~is_same_dataset).alias("foreign_members"),
        )
    )


def find_split_leakage(annotations: DataFrame, splits: DataFrame) -> DataFrame:
    """Return asset_id, annotated_splits and declared_splits for assets in more than one split."""
    split = listed_split(F.col("split_name"))
    split_bit = F.coalesce(
        *(F.when(split == name, bit) for name, bit in _SPLIT_BITS.items()), F.lit(0)
    )
    annotated = annotations.select(
        "asset_id", split_bit.alias("annotated"), F.lit(0).alias("declared")
    )
    members = explode_references(splits, "asset_ids", "asset_id", "split_name")
    declared = members.select(
        "asset_id", F.lit(0).alias("annotated"), split_bit.alias("declared")
    )
    return (
        annotated.unionByName(declared)
        .filter(F.col("asset_id").isNotNull())
        .groupBy("asset_id")
        .agg(
            F.bit_or("annotated").alias("annotated"),
            F.bit_or("declared").alias("declared"),
        )
        .filter("bit_count(annotated | declared) > 1")
        .select(
            "asset_id",
            *(
                _decode_split_names(name).alias(f"{name}_splits")
                for name in ("annotated", "declared")
            ),
        )
    )


def splits_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Validate the declared split lists against their recorded counts and the assets they reference."""
    inputs = open_tables(spark, data)
    return audit_split_lists(inputs["splits"], inputs["assets"], inputs["dataset_info"])


def assets_in_several_splits(spark: SparkSession, data: Source) -> DataFrame:
    """Find assets assigned to more than one split across annotations and declared split lists."""
    inputs = open_tables(spark, data)
    return find_split_leakage(inputs["annotations"], inputs["splits"])


def _decode_split_names(mask_column: str) -> Column:
    return F.concat_ws(
        ",",
        *(
            F.when(F.col(mask_column).bitwiseAND(bit) > 0, name)
            for name, bit in _SPLIT_BITS.items()
        ),
    )
