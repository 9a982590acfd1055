"""Read the object store from either a table or a directory tree.

Both provide bucket, object_name, size_bytes and last_modified. The table stores each file's bytes in `content`;
a directory listing provides `file_url` instead, and tasks download the bytes on demand.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.combining import union_all
from shelfmark.session import parallelism
from shelfmark.sources.inputs import create_small_dataframe
from shelfmark.sources.locations import (
    ArrowLocation,
    Location,
    arrow_location,
    resolve_location,
)
from shelfmark.sources.tasks import map_records
from shelfmark.sources.workspace import stage

# Download settings: the chunk size and the maximum number of attempts before a task fails.
CHUNK_BYTES = 1024 * 1024
MAX_ATTEMPTS = 10

_PAUSE_SECONDS = 0.1
_FILES_PER_BATCH = 16
_FOLDERS_PER_TASK = 100
_MAX_LISTING_TASKS = 10_000
_LISTING_SCHEMA = "object_name string, size_bytes bigint, last_modified timestamp, is_subfolder boolean"


def filter_objects_by_prefix(
    objects_df: DataFrame, bucket: str, prefix: str = ""
) -> DataFrame:
    """Return the objects in `bucket` whose names start with `prefix`, at any depth."""
    return objects_df.filter(
        (F.col("bucket") == bucket) & F.col("object_name").startswith(prefix)
    )


def list_folder(
    spark: SparkSession, root: str | Location, bucket: str, prefix: str = ""
) -> DataFrame:
    """List the files under `root` as objects in `bucket`, using a parallel breadth-first traversal.

    Unlike Spark's file sources, this includes empty files and names that start with '_' or '.'. An empty
    folder is listed as a folder marker.
    """
    root = resolve_location(spark, root).for_tasks()
    folders_df = create_small_dataframe(
        spark, [(prefix[: prefix.rfind("/") + 1],)], "object_name string"
    )
    folder_count = 1
    level_dfs = []
    while folder_count:
        task_count = min(
            folder_count,
            max(
                parallelism(spark),
                min(folder_count // _FOLDERS_PER_TASK, _MAX_LISTING_TASKS),
            ),
        )
        level_df = stage(
            map_records(
                folders_df.repartition(task_count),
                partial(_list_entries, root),
                _LISTING_SCHEMA,
            )
        )
        level_dfs.append(level_df.filter("NOT is_subfolder"))
        folders_df = level_df.filter("is_subfolder").select("object_name")
        folder_count = folders_df.count()
    objects_df = union_all(level_dfs).select(
        F.lit(bucket).alias("bucket"),
        "object_name",
        "size_bytes",
        "last_modified",
        F.concat(F.lit(f"{root.url}/"), "object_name").alias("file_url"),
    )
    return filter_objects_by_prefix(objects_df, bucket, prefix)


def contents(objects_df: DataFrame) -> DataFrame:
    """Return bucket, object_name and `content`. Each file must fit in a single binary value."""
    if "content" in objects_df.columns:
        return objects_df.select("bucket", "object_name", "content")
    return _fetch(objects_df, b"".join, "content", "binary")


def compute_content_digests(objects_df: DataFrame) -> DataFrame:
    """Return bucket, object_name and `digest` (hex-encoded SHA-256) for each non-empty file."""
    if "content" in objects_df.columns:
        non_empty_df = objects_df.filter(F.length("content") > 0)
        return non_empty_df.select(
            "bucket", "object_name", F.sha2("content", 256).alias("digest")
        )
    return stage(
        _fetch(objects_df.filter(F.col("size_bytes") > 0), _sha256, "digest", "string")
    )


def download(file: ArrowLocation) -> Iterator[bytes]:
    """Stream a file in chunks. After a connection failure, retry and resume from the last byte received."""
    offset = 0
    for attempts_left in reversed(range(MAX_ATTEMPTS)):
        try:
            with file.open() as source:
                source.seek(offset)
                while chunk := source.read(CHUNK_BYTES):
                    offset += len(chunk)
                    yield chunk
            return
        except OSError as error:
            if not attempts_left or isinstance(error, FileNotFoundError):
                raise
            time.sleep(_PAUSE_SECONDS * (MAX_ATTEMPTS - attempts_left))


def _fetch(
    objects_df: DataFrame,
    reducer: Callable[[Iterable[bytes]], object],
    column: str,
    kind: str,
) -> DataFrame:
    spark = objects_df.sparkSession
    storage = arrow_location(spark, "file:/")

    def fetch_files(files: Iterator[dict]) -> Iterator[dict]:
        return (
            file | {column: reducer(download(storage.at(file["file_url"])))}
            for file in files
        )

    # The listing is small, so without repartitioning a few tasks would handle all the downloads.
    files_df = objects_df.select("bucket", "object_name", "file_url").repartition(
        parallelism(spark), "file_url"
    )
    return map_records(
        files_df,
        fetch_files,
        f"bucket string, object_name string, {column} {kind}",
        _FILES_PER_BATCH,
    )


def _sha256(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def _list_entries(root: ArrowLocation, folders: Iterator[dict]) -> Iterator[dict]:
    for folder in folders:
        name = folder["object_name"]
        location = root / name.rstrip("/") if name else root
        entries = location.entries()
        for entry in entries:
            is_subfolder = entry.type == fs.FileType.Directory
            yield _build_listing_record(
                name + entry.base_name + "/" * is_subfolder, entry, is_subfolder
            )
        if name and not entries and location.exists():
            yield _build_listing_record(name, location.info(), False)


def _build_listing_record(name: str, entry: fs.FileInfo, is_subfolder: bool) -> dict:
    size = entry.size or 0
    return {
        "object_name": name,
        "size_bytes": size,
        "last_modified": entry.mtime,
        "is_subfolder": is_subfolder,
    }
