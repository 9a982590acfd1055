"""Clean the declared split lists, or rebuild them from annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import listed_split
from shelfmark.operators.collecting import group_collect_chunked, group_collect_ids
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.vocabulary import update_list_elements
from shelfmark.plans.common import (
    build_asset_lookup,
    get_latest_datasets,
    get_current_tables,
    open_catalogue,
)
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, Tables
from shelfmark.sources.schemas import SPLITS
from shelfmark.sources.workspace import stage

_SPLIT_KEY = ("dataset_id", "split_name")


def get_split_members(tables: Tables) -> DataFrame:
    """Return dataset_id, split_name and asset_ids (a single ID) for each asset annotated in a split."""
    split = listed_split(F.col("split_name")).alias("split_name")
    asset_splits = tables["annotations"].select("asset_id", split).dropna().distinct()
    datasets = get_latest_datasets(tables["dataset_info"]).select(
        "data_name", "dataset_id"
    )
    asset_datasets = build_asset_lookup(
        join_lookup(tables["assets"], datasets, "data_name", "inner"), "dataset_id"
    )
    return asset_splits.join(asset_datasets, "asset_id").select(
        *_SPLIT_KEY, F.col("asset_id").alias("asset_ids")
    )


def build_chunked_split_lists(tables: Tables, members_per_list: int) -> DataFrame:
    """Build splits rows from `get_split_members`, in chunks of at most `members_per_list` assets."""
    members = stage(get_split_members(tables))
    return group_collect_chunked(
        members, _SPLIT_KEY, "asset_ids", members_per_list, distinct=False
    ).drop("chunk_no")


def cleaned_lists(splits: DataFrame, assets: DataFrame) -> DataFrame:
    """Remove null, duplicate and unknown asset IDs, recompute counts, and drop empty and duplicate lists."""
    asset_lookup = build_asset_lookup(assets)
    filtered_splits = update_list_elements(
        splits, "asset_ids", asset_lookup, "asset_id", "asset_id", keep_unmatched=False
    )
    deduplicated = filtered_splits.select(
        *_SPLIT_KEY, F.array_distinct(F.array_compact("asset_ids")).alias("asset_ids")
    ).distinct()
    return deduplicated.withColumn("count", F.size("asset_ids")).filter(
        F.col("count") > 0
    )


def clean_split_lists(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Remove null, duplicate and deleted members from the stored split lists, fix their counts, and return them."""
    catalogue = open_catalogue(spark, output)
    tables = get_current_tables(catalogue, data)
    return _replace_splits(catalogue, cleaned_lists(tables["splits"], tables["assets"]))


def rebuild_splits(
    spark: SparkSession, data: Source, *, output: str | None = None
) -> DataFrame:
    """Overwrite the splits table with one member list per dataset and split, and return the committed rows."""
    catalogue = open_catalogue(spark, output)
    members = get_split_members(get_current_tables(catalogue, data))
    return _replace_splits(
        catalogue, group_collect_ids(members, _SPLIT_KEY, "asset_ids")
    )


def rebuild_splits_chunked(
    spark: SparkSession,
    data: Source,
    *,
    members_per_list: int = 1_000,
    output: str | None = None,
) -> DataFrame:
    """Like `rebuild_splits`, but chunk each split into bounded lists to support splits of any size."""
    catalogue = open_catalogue(spark, output)
    return _replace_splits(
        catalogue,
        build_chunked_split_lists(
            get_current_tables(catalogue, data), members_per_list
        ),
    )


def _replace_splits(catalogue: Catalogue, splits: DataFrame) -> DataFrame:
    catalogue.commit(catalogue.replacing(SPLITS, splits))
    return catalogue.read(SPLITS)
