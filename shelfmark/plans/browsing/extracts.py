"""Extract the rows referenced by a selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import links
from shelfmark.plans.common import DEPENDENCY_LINKS, get_row_keys
from shelfmark.sources.inputs import Source, open_tables


def semi_extract(
    spark: SparkSession, data: Source, *, split_name: str = "train"
) -> DataFrame:
    """Extract the assets that have an annotation in a split."""
    inputs = open_tables(spark, data)
    return links.semi_extract(
        inputs["assets"],
        _filter_by_split(inputs["annotations"], split_name),
        "asset_id",
        even=True,
    )


def semi_extract_list_key(
    spark: SparkSession, data: Source, *, split_name: str = "test"
) -> DataFrame:
    """Extract the assets referenced by a split's asset_ids arrays."""
    inputs = open_tables(spark, data)
    assets = inputs["assets"].select("asset_id", "data_name", "filename", "uri")
    return links.semi_extract(
        assets,
        _filter_by_split(inputs["splits"], split_name),
        "asset_id",
        "asset_ids",
        even=True,
    )


def reference_closure(
    spark: SparkSession,
    data: Source,
    *,
    split_name: str = "test",
    relationships: Sequence[links.ForeignKey] = DEPENDENCY_LINKS,
) -> DataFrame:
    """List the keys of a split's annotations and all catalogue rows they depend on, including via multi-label arrays."""
    inputs = open_tables(spark, data)
    selection = _filter_by_split(inputs["annotations"], split_name)
    return get_row_keys(
        links.reference_closure("annotations", selection, inputs, relationships)
    )


def _filter_by_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split_name") == split_name)
