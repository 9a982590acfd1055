"""Recovery drills. Each runs in scratch space and must return the same report as an uninterrupted run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.paging import read_page
from shelfmark.plans.common import load_catalogue
from shelfmark.plans.exporting.bundles import bundle_masks, plan_mask_archives
from shelfmark.plans.importing.uploads import (
    DEFAULT_USER,
    count_imported,
    import_and_log,
    register_uploads,
)
from shelfmark.sources.archives import get_archive_folder, write_archives
from shelfmark.sources.inputs import Source, open_tables
from shelfmark.sources.locations import Location
from shelfmark.sources.objects import CHUNK_BYTES
from shelfmark.sources.schemas import ASSETS, IMPORT_USER
from shelfmark.sources.workspace import scratch_folder, stage


def import_restart(
    spark: SparkSession, data: Source, *, user: str = DEFAULT_USER
) -> DataFrame:
    """Simulate an import failing between its two writes, then resume it and count the imported rows.

    The import is interrupted before it is logged, resumed from persisted state, and rerun to check idempotency.
    """
    objects = open_tables(spark, data)["stored_objects"]
    initial_catalogue = load_catalogue(spark, data, None, ASSETS, IMPORT_USER)
    register_uploads(initial_catalogue.latest(), objects, user)
    import_and_log(initial_catalogue.latest(), objects, user)
    import_and_log(initial_catalogue.latest(), objects, user)
    return count_imported(initial_catalogue.latest(), initial_catalogue.version)


def bundle_resume(spark: SparkSession, data: Source) -> DataFrame:
    """Simulate a failure while archiving mask files, then resume and count the files per folder."""
    inputs = open_tables(spark, data)
    folder = scratch_folder(spark, "bundle")
    plan, _ = plan_mask_archives(inputs["annotations"], inputs["stored_objects"])
    _simulate_partial_write(
        plan, inputs["stored_objects"], get_archive_folder(plan, folder)
    )
    return bundle_masks(spark, inputs, output=folder.url)


def _simulate_partial_write(
    plan: DataFrame, objects: DataFrame, archive_folder: Location
) -> None:
    """Simulate a crash by writing half of the archives to a new folder and truncating the last one."""
    archive_names = stage(plan.select("archive_name").distinct())
    middle_row = read_page(
        archive_names, archive_names.count() // 2 + 1, 1, "archive_name"
    ).first()
    if middle_row is None:
        return
    write_archives(
        plan.filter(F.col("archive_name") <= middle_row.archive_name),
        objects,
        archive_folder,
    )
    last_archive = archive_folder.for_tasks() / middle_row.archive_name
    with last_archive.open() as archive_file:
        truncated_bytes = archive_file.read(min(archive_file.size() // 2, CHUNK_BYTES))
    last_archive.write_bytes(truncated_bytes)
