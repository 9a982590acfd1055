"""Register uploaded media files as assets and log who imported them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import (
    SCHEME,
    build_object_uri,
    base_name,
    media_type,
    extract_top_level_folder,
)
from shelfmark.operators.checks import get_max_id, require_unique_key
from shelfmark.operators.numbering import assign_dense_ids
from shelfmark.plans.common import load_catalogue
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.objects import filter_objects_by_prefix
from shelfmark.sources.schemas import ASSETS, IMPORT_USER, Table
from shelfmark.sources.workspace import stage

INBOX = "inbox"
DEFAULT_USER = "importer"

# Pending log rows for imports whose assets are committed but which aren't yet recorded in import_user.
UNLOGGED_IMPORTS = Table("unlogged_imports", IMPORT_USER.ddl)


def build_new_assets(
    objects: DataFrame, assets: DataFrame, bucket: str = INBOX, prefix: str = ""
) -> DataFrame:
    """Build asset rows for unregistered media uploads, with consecutive ids after the current maximum.

    A file's top-level folder is its dataset name, so files at the bucket root are skipped. The result is staged.
    """
    object_name = F.col("object_name")
    uploads = filter_objects_by_prefix(objects, bucket, prefix).filter(
        object_name.contains("/") & media_type(object_name).isNotNull()
    )
    candidates = uploads.select(
        build_object_uri().alias("uri"),
        extract_top_level_folder(object_name).alias("data_name"),
        base_name(object_name).alias("filename"),
        media_type(object_name).alias("source_type"),
    )
    registered = (
        assets.filter(F.col("uri").startswith(f"{SCHEME}{bucket}/{prefix}"))
        .select("uri")
        .distinct()
    )
    unregistered = stage(candidates.join(registered, "uri", "left_anti"))
    if unregistered.isEmpty():
        return ASSETS.complete(unregistered)
    new_assets = stage(
        assign_dense_ids(unregistered, get_max_id(assets, "asset_id"), "uri")
    )
    require_unique_key(new_assets, "asset_id")
    return ASSETS.complete(new_assets)


def build_import_log_rows(new_assets: DataFrame, user: str) -> DataFrame:
    """Build one import_user row with the current timestamp for each dataset in `new_assets`."""
    now = F.lit(datetime.now(UTC))
    datasets = new_assets.select(F.col("data_name").alias("dataset_name")).distinct()
    return datasets.withColumns(
        {"username": F.lit(user), "import_time": now, "last_updated_time": now}
    )


def register_uploads(
    catalogue: Catalogue,
    objects: DataFrame,
    user: str,
    bucket: str = INBOX,
    prefix: str = "",
) -> None:
    """Append the new assets and their pending log rows in one commit (step 1 of a logged import)."""
    new_assets = build_new_assets(objects, catalogue.read(ASSETS), bucket, prefix)
    if not new_assets.isEmpty():
        pending_log_change = catalogue.appending(
            UNLOGGED_IMPORTS, build_import_log_rows(new_assets, user)
        )
        catalogue.commit(catalogue.appending(ASSETS, new_assets), pending_log_change)


def log_imports(catalogue: Catalogue) -> None:
    """Move pending log rows to import_user, including any from interrupted runs (step 2 of a logged import)."""
    if catalogue.folders(UNLOGGED_IMPORTS):
        pending_rows = catalogue.read(UNLOGGED_IMPORTS)
        catalogue.commit(
            catalogue.appending(IMPORT_USER, pending_rows),
            catalogue.replacing(UNLOGGED_IMPORTS, None),
        )


def import_and_log(
    catalogue: Catalogue,
    objects: DataFrame,
    user: str,
    bucket: str = INBOX,
    prefix: str = "",
) -> None:
    """Register the uploads and log the import. Idempotent: a rerun completes an interrupted import or is a no-op."""
    register_uploads(catalogue, objects, user, bucket, prefix)
    log_imports(catalogue)


def count_imported(catalogue: Catalogue, since_version: int) -> DataFrame:
    """Return assets_added, distinct_ids and log_rows_added per data_name for rows committed after `since_version`."""
    assets_by_dataset = catalogue.added_since(since_version, ASSETS).groupBy(
        "data_name"
    )
    logs_by_dataset = catalogue.added_since(since_version, IMPORT_USER).groupBy(
        F.col("dataset_name").alias("data_name")
    )
    return (
        assets_by_dataset.agg(
            F.count("*").alias("assets_added"),
            F.count_distinct("asset_id").alias("distinct_ids"),
        )
        .join(
            logs_by_dataset.agg(F.count("*").alias("log_rows_added")),
            "data_name",
            "full",
        )
        .fillna(0)
    )


def import_assets(
    spark: SparkSession,
    data: Source,
    *,
    bucket: str = INBOX,
    prefix: str = "",
    output: str | None = None,
) -> DataFrame:
    """Append a bucket's unregistered media files to assets, with ids after the current maximum; return the new rows."""
    catalogue = load_catalogue(spark, data, output, ASSETS)
    start_version = catalogue.version
    new_assets = build_new_assets(
        open_tables(spark, data)["stored_objects"],
        catalogue.read(ASSETS),
        bucket,
        prefix,
    )
    catalogue.commit(catalogue.appending(ASSETS, new_assets))
    return catalogue.added_since(start_version, ASSETS).select(
        "uri", "asset_id", "data_name", "filename", "source_type"
    )


def import_uploads(
    spark: SparkSession,
    data: Source,
    *,
    bucket: str = INBOX,
    prefix: str = "",
    user: str = DEFAULT_USER,
    output: str | None = None,
) -> DataFrame:
    """Like import_assets, but also log the import under `user` and return import counts per dataset."""
    catalogue = load_catalogue(spark, data, output, ASSETS, IMPORT_USER)
    start_version = catalogue.version
    import_and_log(
        catalogue, open_tables(spark, data)["stored_objects"], user, bucket, prefix
    )
    return count_imported(catalogue, start_version)
