"""Scratch space on shared cluster storage.

Each process creates its own folder under `spark.checkpoint.dir` and deletes it on exit.
"""

from __future__ import annotations

import atexit
import logging
import re
import tempfile
import threading
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfmark.errors import SharedDirectoryNotConfigured
from shelfmark.functions.columns import Names, as_list
from shelfmark.session import changed_settings
from shelfmark.sources.locations import Location, resolve_location, unique_name

logger = logging.getLogger(__name__)

_own_folders: dict[str, Location] = {}
_process_folders_lock = threading.Lock()
_scoped_scratch_folders: ContextVar[list[Location]] = ContextVar("short_lived_scratch")
_staged_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def stage(
    rows: DataFrame,
    reader: SparkSession | None = None,
    partition_by: Names = (),
    compression: str | None = None,
) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and prevents non-deterministic values from being
    recomputed. It also gives Spark accurate size statistics, so the result is broadcast only if it is small.
    The result is read in the `reader` session, which defaults to the session of `rows`. Filters on the
    `partition_by` columns benefit from partition pruning. `compression` overrides the session's Parquet codec.
    """
    spark = reader or rows.sparkSession
    folder = scratch_folder(spark, "stage")
    rows.write.partitionBy(as_list(partition_by)).parquet(
        folder.url, compression=compression
    )
    staged_df = spark.read.schema(rows.schema).parquet(folder.url)
    _staged_locations[staged_df] = folder
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by `stage`, ignoring any others. Call only after their last read."""
    _remove_folders(
        [_staged_locations.pop(df) for df in dfs if df in _staged_locations]
    )


def restage(rows: DataFrame, *previous_dfs: DataFrame) -> DataFrame:
    """Stage the result of an iteration, then release the staged DataFrames it was computed from."""
    staged_df = stage(rows)
    release_staged(*previous_dfs)
    return staged_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection.

    A job that stages each step then needs executor disk space only for its largest step, not all steps combined.
    """
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def output_folder(
    spark: SparkSession, output: str | Location | None, prefix: str
) -> Location:
    """Resolve a job's `output` location, falling back to a scratch folder for trial runs without one."""
    return (
        scratch_folder(spark, prefix)
        if output is None
        else resolve_location(spark, output)
    )


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path, not yet created, that is deleted when the process or `short_lived_scratch` block exits."""
    checkpoint_dir = get_checkpoint_folder(spark)
    with _process_folders_lock:
        if checkpoint_dir not in _own_folders:
            _own_folders[checkpoint_dir] = (
                resolve_location(spark, checkpoint_dir) / unique_name("shelfmark")
            ).make_folder()
        folder = _own_folders[checkpoint_dir] / unique_name(prefix)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete data staged within the block on exit, so long-running processes don't accumulate scratch files."""
    folders: list[Location] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        _remove_folders(folders)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir and hasattr(spark, "sparkContext"):
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
        return tempfile.gettempdir()
    raise SharedDirectoryNotConfigured(
        "set spark.checkpoint.dir to a folder that every executor can read and write"
    )


@atexit.register
def _remove_process_folders() -> None:
    _remove_folders(_own_folders.values())


def _remove_folders(folders: Iterable[Location]) -> None:
    for folder in folders:
        try:
            folder.remove_folder()
        except FileNotFoundError:
            continue
        except Exception as error:
            logger.warning(
                "could not remove the scratch folder %s: %s", folder.url, error
            )
