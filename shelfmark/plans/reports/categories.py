"""Reports on the distribution of annotations across categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import label_ids
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.graphs import transitive_closure
from shelfmark.plans.common import count_annotations, build_asset_lookup
from shelfmark.sources.inputs import Source, Tables, open_tables


def count_labels(tables: Tables) -> DataFrame:
    """Count annotations and assets per dataset, split and category. An annotation is counted once per label."""
    labels = tables["annotations"].withColumn("category_id", F.explode(label_ids()))
    per_asset = count_annotations(labels, "asset_id", "split_name", "category_id")
    counts = (
        join_lookup(
            per_asset,
            build_asset_lookup(tables["assets"], "data_name"),
            "asset_id",
            "inner",
        )
        .groupBy("data_name", "split_name", "category_id")
        .agg(
            F.sum("annotation_count").alias("annotation_count"),
            F.count("*").alias("asset_count"),
        )
    )
    category_names = tables["categories"].select(
        "category_id", F.col("name").alias("category_name"), "supercategory"
    )
    return counts.join(category_names, "category_id").select(
        "data_name",
        "split_name",
        "category_id",
        "category_name",
        "supercategory",
        "annotation_count",
        "asset_count",
    )


def get_category_ancestors(categories: DataFrame) -> DataFrame:
    """Return (category_id, name) pairs for each category's own name and those of all its ancestors."""
    names = F.explode(F.array_compact(F.array("name", "supercategory")))
    direct = categories.select("category_id", names.alias("name"))
    ancestors = direct.join(
        transitive_closure(categories, "name", "supercategory"), "name"
    )
    return direct.union(ancestors.select("category_id", "supercategory")).distinct()


def rollup_category_counts(categories: DataFrame, annotations: DataFrame) -> DataFrame:
    """Count the categories, annotations and assets in the subtree of each category name."""
    ancestors = get_category_ancestors(categories)
    per_asset = count_annotations(annotations, "category_id", "asset_id")
    usage_counts = (
        join_lookup(per_asset, ancestors, "category_id", "inner")
        .groupBy("name")
        .agg(
            F.sum("annotation_count").alias("annotation_count"),
            F.count_distinct("asset_id").alias("asset_count"),
        )
    )
    return (
        ancestors.groupBy("name")
        .agg(F.count("*").alias("category_count"))
        .join(usage_counts, "name", "left")
        .fillna(0)
    )


def category_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Count annotations and assets per dataset, split and category, to help choose what to export."""
    return count_labels(open_tables(spark, data))


def category_tree_counts(spark: SparkSession, data: Source) -> DataFrame:
    """Roll up annotation counts through the category hierarchy, following supercategories to any depth."""
    inputs = open_tables(spark, data)
    return rollup_category_counts(inputs["categories"], inputs["annotations"])
