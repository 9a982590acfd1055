"""Import a full delivery in one atomic commit: dataset rows, assets, annotations, split lists and the import log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.annotations import SPLIT_NAMES, listed_split
from shelfmark.operators.checks import get_max_id, require_unique_key
from shelfmark.operators.collecting import group_collect_chunked
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.numbering import assign_dense_ids
from shelfmark.plans.common import MEMBERS_PER_LIST, get_latest_datasets, load_catalogue
from shelfmark.plans.importing.labels import (
    build_annotations,
    resolve_label_lines,
    build_line_tracking_changes,
    filter_unprocessed_lines,
)
from shelfmark.plans.importing.uploads import (
    DEFAULT_USER,
    INBOX,
    build_import_log_rows,
    build_new_assets,
)
from shelfmark.session import run_in_parallel
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, open_tables, create_small_dataframe
from shelfmark.sources.label_files import read_label_lines
from shelfmark.sources.objects import filter_objects_by_prefix
from shelfmark.sources.schemas import (
    ANNOTATIONS,
    ASSETS,
    CATEGORIES,
    DATASET_INFO,
    IMPORT_USER,
    SPLITS,
)
from shelfmark.sources.workspace import stage

IMPORTED_TABLES = (ASSETS, ANNOTATIONS, CATEGORIES, DATASET_INFO, SPLITS, IMPORT_USER)

_IMPORT_REPORT_SCHEMA = """data_name string, dataset_id bigint, is_new boolean, assets_added bigint, annotations_added bigint,
    train_assets bigint, valid_assets bigint, test_assets bigint"""


def import_delivery(
    catalogue: Catalogue,
    objects: DataFrame,
    bucket: str,
    prefix: str,
    user: str,
    members_per_list: int = MEMBERS_PER_LIST,
) -> DataFrame:
    """Import unregistered media under a prefix and the label lines that reference them; return counts per dataset.

    All tables are updated in one atomic commit, so an interrupted import leaves no partial state and is safe to retry.
    """
    assets = build_new_assets(objects, catalogue.read(ASSETS), bucket, prefix)
    if assets.isEmpty():
        return create_small_dataframe(catalogue.spark, [], _IMPORT_REPORT_SCHEMA)
    delivery_objects = filter_objects_by_prefix(objects, bucket, prefix)
    datasets, resolved_lines = run_in_parallel(
        catalogue.spark,
        lambda: _resolve_datasets(assets, catalogue.read(DATASET_INFO)),
        lambda: resolve_label_lines(
            read_label_lines(delivery_objects),
            assets,
            catalogue.read(CATEGORIES),
            require_label=False,
        ),
    )
    annotations = build_annotations(resolved_lines)
    split_members, _ = run_in_parallel(
        catalogue.spark,
        lambda: _get_split_members(annotations, assets, datasets),
        lambda: require_unique_key(annotations, "annotation_id"),
    )
    catalogue.commit(
        catalogue.appending(DATASET_INFO, _build_draft_datasets(datasets, user)),
        catalogue.appending(ASSETS, assets),
        catalogue.appending(ANNOTATIONS, annotations),
        catalogue.appending(
            SPLITS, _build_split_lists(split_members, members_per_list)
        ),
        catalogue.appending(IMPORT_USER, build_import_log_rows(assets, user)),
        *build_line_tracking_changes(
            catalogue, filter_unprocessed_lines(catalogue, resolved_lines)
        ),
    )
    dataset_counts = split_members.groupBy("dataset_id").agg(
        F.sum("annotation_count").alias("annotations_added"),
        *(
            F.count_if(F.col("split_name") == name).alias(f"{name}_assets")
            for name in SPLIT_NAMES
        ),
    )
    return join_lookup(datasets, dataset_counts, "dataset_id").fillna(0)


def import_dataset(
    spark: SparkSession,
    data: Source,
    *,
    bucket: str = INBOX,
    prefix: str = "",
    user: str = DEFAULT_USER,
    members_per_list: int = MEMBERS_PER_LIST,
    output: str | None = None,
) -> DataFrame:
    """Import a bucket's uploaded datasets into the catalogue at `output` and return import counts per dataset.

    Each split's asset list is chunked into rows of at most `members_per_list` assets.
    """
    catalogue = load_catalogue(spark, data, output, *IMPORTED_TABLES)
    objects = open_tables(spark, data)["stored_objects"]
    return import_delivery(catalogue, objects, bucket, prefix, user, members_per_list)


def _resolve_datasets(assets: DataFrame, dataset_info: DataFrame) -> DataFrame:
    """Return data_name, dataset_id, is_new and assets_added, assigning the next sequential ids to new datasets."""
    asset_counts = assets.groupBy("data_name").agg(F.count("*").alias("assets_added"))
    joined = stage(
        join_lookup(
            asset_counts,
            get_latest_datasets(dataset_info).select("data_name", "dataset_id"),
            "data_name",
        )
    )
    flagged = joined.select(
        "data_name",
        "dataset_id",
        F.col("dataset_id").isNull().alias("is_new"),
        "assets_added",
    )
    new_datasets = assign_dense_ids(
        flagged.filter("is_new"),
        get_max_id(dataset_info, "dataset_id"),
        "data_name",
        "dataset_id",
    )
    datasets = stage(flagged.filter("NOT is_new").unionByName(new_datasets))
    require_unique_key(datasets, "dataset_id")
    return datasets


def _build_draft_datasets(datasets: DataFrame, user: str) -> DataFrame:
    metadata = {
        "status": F.lit("draft"),
        "contributor": F.lit(user),
        "date_created": F.lit(datetime.now(UTC)),
    }
    return DATASET_INFO.complete(datasets.filter("is_new").withColumns(metadata))


def _get_split_members(
    annotations: DataFrame, assets: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Return annotation_count and dataset_id per asset and split; split_name is null outside train, val and test."""
    split = F.when(
        F.col("split_name") != "valid", listed_split(F.col("split_name"))
    ).alias("split_name")
    annotation_counts = annotations.groupBy("asset_id", split).agg(
        F.count("*").alias("annotation_count")
    )
    with_data_name = annotation_counts.join(
        assets.select("asset_id", "data_name"), "asset_id"
    )
    return stage(
        join_lookup(
            with_data_name, datasets.select("data_name", "dataset_id"), "data_name"
        ).drop("data_name")
    )


def _build_split_lists(split_members: DataFrame, members_per_list: int) -> DataFrame:
    assigned_members = split_members.filter(
        F.col("split_name").isNotNull()
    ).withColumnRenamed("asset_id", "asset_ids")
    split_lists = group_collect_chunked(
        assigned_members,
        ["dataset_id", "split_name"],
        "asset_ids",
        members_per_list,
        distinct=False,
    )
    return SPLITS.complete(split_lists)
