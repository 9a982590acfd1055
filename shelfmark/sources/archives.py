"""Read and write zip archives in Spark tasks, one entry at a time.

A plan has one row per entry: archive_name, entry_name, and the uri, size_bytes and last_modified of its file.
Each archive's comment stores a fingerprint of its planned entries and is written last, so it distinguishes
complete archives from partially written or stale ones.
"""

from __future__ import annotations

import hashlib
import io
import math
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.addresses import SCHEME, build_object_uri
from shelfmark.functions.columns import any_of
from shelfmark.operators.combining import join_lookup
from shelfmark.session import changed_settings, parallelism
from shelfmark.sources.locations import ArrowLocation, Location, unique_name
from shelfmark.sources.objects import CHUNK_BYTES, download
from shelfmark.sources.tasks import map_records
from shelfmark.sources.workspace import stage

_ARCHIVE_SCHEMA = "archive_name string, archive_bytes bigint"
_ENTRY_SCHEMA = "archive_name string, entry_name string, content_bytes bigint, content_sha256 string"

_ARCHIVES_PER_TASK = 1_000
_BYTES_PER_TASK = 1024**3
_MAX_FILTERED_BUCKETS = 50
_INITIAL_PARTITION_NUM_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_READ_BUFFER_BYTES = 256 * 1024
_FILE_MODE = 0o100644


def get_archive_folder(
    plan: DataFrame, export_root: Location, parent: Location | None = None
) -> Location:
    """Return a deterministic archive folder unique to this export and plan, so only a resumed run reuses it."""
    fingerprint = plan.agg(
        F.bit_xor(F.xxhash64("archive_name", _entry_hash()))
    ).first()[0]
    digest = hashlib.sha256(f"{export_root.url} {fingerprint}".encode()).hexdigest()
    return (parent or export_root) / f"archives-{digest[:16]}"


def write_archives(plan: DataFrame, objects: DataFrame, folder: Location) -> DataFrame:
    """Write the planned archives to `folder`, and return their archive_name and archive_bytes.

    Completed archives are skipped. The rest are written to a temporary path and then moved into place,
    so task retries and speculative execution are safe. The same entries always produce the same bytes.
    """
    is_new = not folder.exists()
    folder = folder.make_folder().for_tasks()
    if is_new:
        return _write(plan, objects, folder)
    completed = stage(
        map_records(
            _repartition_archives(_summarize_planned_archives(plan)),
            partial(_find_completed_archives, folder),
            _ARCHIVE_SCHEMA,
        )
    )
    pending = join_lookup(
        plan, completed.select("archive_name"), "archive_name", "left_anti"
    )
    return completed.unionByName(_write(pending, objects, folder))


def read_archives(archives: DataFrame, folder: Location) -> DataFrame:
    """Read the archives and return archive_name, entry_name, content_bytes and content_sha256 for every entry."""
    return map_records(
        _repartition_archives(archives),
        partial(_unpack_archives, folder.for_tasks()),
        _ENTRY_SCHEMA,
    )


@contextmanager
def entries_by_archive(plan: DataFrame, objects: DataFrame) -> Iterator[DataFrame]:
    """Yield the planned entries with their `content` or `file_url`, partitioned by archive and sorted.

    The partition count scales with the total size of the entries.
    """
    source_column = "content" if "content" in objects.columns else "file_url"
    entries = join_lookup(
        plan.select(
            "archive_name", "entry_name", "uri", _entry_hash().alias("entry_hash")
        ),
        objects.filter(_build_pushdown_filter(plan)).select(
            build_object_uri().alias("uri"), source_column
        ),
        "uri",
        "inner",
    ).drop("uri")
    num_tasks = _task_count(_summarize_planned_archives(plan))
    # AQE can coalesce small partitions when content is inline, but can't estimate the work from shuffled URLs.
    if source_column == "content":
        by_archive = entries.repartition("archive_name")
    else:
        by_archive = entries.repartition(num_tasks, "archive_name")
    with changed_settings(
        plan.sparkSession,
        {
            _INITIAL_PARTITION_NUM_CONF: str(
                max(num_tasks, parallelism(plan.sparkSession))
            )
        },
    ):
        yield by_archive.sortWithinPartitions("archive_name", "entry_name")


def _build_pushdown_filter(plan: DataFrame) -> Column:
    """Build a pushdown predicate for the objects scan from the planned buckets and their object name ranges."""
    uri_parts = F.split(F.substr("uri", F.lit(len(SCHEME) + 1)), "/", 2)
    name_ranges = (
        plan.groupBy(uri_parts[0])
        .agg(F.min(uri_parts[1]), F.max(uri_parts[1]))
        .take(_MAX_FILTERED_BUCKETS + 1)
    )
    if len(name_ranges) > _MAX_FILTERED_BUCKETS:
        return F.lit(True)
    return any_of(
        (F.col("bucket") == bucket) & F.col("object_name").between(*bounds)
        for bucket, *bounds in name_ranges
    )


def _write(plan: DataFrame, objects: DataFrame, folder: ArrowLocation) -> DataFrame:
    drafts = (folder / unique_name("_drafts")).make_folder()
    try:
        with entries_by_archive(plan, objects) as sorted_entries:
            return stage(
                map_records(
                    sorted_entries,
                    partial(_pack_archives, drafts, folder),
                    _ARCHIVE_SCHEMA,
                )
            )
    finally:
        drafts.remove_folder()


def _entry_hash() -> Column:
    return F.xxhash64("entry_name", "uri", "size_bytes", "last_modified")


def _summarize_planned_archives(plan: DataFrame) -> DataFrame:
    return plan.groupBy("archive_name").agg(
        F.sum("size_bytes").alias("archive_bytes"),
        F.bit_xor(_entry_hash()).alias("fingerprint"),
    )


def _task_count(archives: DataFrame) -> int:
    num_archives, total_bytes = archives.agg(
        F.count("*"), F.sum("archive_bytes")
    ).first()
    target_tasks = max(
        parallelism(archives.sparkSession),
        num_archives / _ARCHIVES_PER_TASK,
        (total_bytes or 0) / _BYTES_PER_TASK,
    )
    return max(1, min(num_archives, math.ceil(target_tasks)))


def _repartition_archives(archives: DataFrame) -> DataFrame:
    return archives.repartition(_task_count(archives))


def _pack_archives(
    drafts: ArrowLocation, folder: ArrowLocation, entries: Iterator[dict]
) -> Iterator[dict]:
    for name, members in groupby(entries, itemgetter("archive_name")):
        temp_file = drafts / unique_name("archive")
        with temp_file.create() as sink:
            with zipfile.ZipFile(sink, "w") as archive:
                fingerprint = 0
                for entry in members:
                    _add_entry(archive, entry, folder)
                    fingerprint ^= entry["entry_hash"]
                archive.comment = _fingerprint_comment(fingerprint)
            size = sink.tell()
        temp_file.move_to(folder / name)
        yield {"archive_name": name, "archive_bytes": size}


def _add_entry(archive: zipfile.ZipFile, entry: dict, storage: ArrowLocation) -> None:
    header = zipfile.ZipInfo()
    header.filename = entry["entry_name"]
    header.compress_type = zipfile.ZIP_DEFLATED
    header.external_attr = _FILE_MODE << 16
    if "content" in entry:
        archive.writestr(header, entry["content"])
    else:
        with archive.open(header, "w", force_zip64=True) as member:
            member.writelines(download(storage.at(entry["file_url"])))


def _find_completed_archives(
    folder: ArrowLocation, planned: Iterable[dict]
) -> Iterator[dict]:
    for expected in planned:
        try:
            with (folder / expected["archive_name"]).open() as source, zipfile.ZipFile(
                source
            ) as archive:
                comment, size = archive.comment, source.size()
        except (FileNotFoundError, zipfile.BadZipFile):
            continue
        if comment == _fingerprint_comment(expected["fingerprint"]):
            yield {"archive_name": expected["archive_name"], "archive_bytes": size}


def _unpack_archives(folder: ArrowLocation, archives: Iterable[dict]) -> Iterator[dict]:
    for name in map(itemgetter("archive_name"), archives):
        source = io.BufferedReader((folder / name).open(), _READ_BUFFER_BYTES)
        with source, zipfile.ZipFile(source) as archive:
            for header in archive.infolist():
                digest, length = hashlib.sha256(), 0
                with archive.open(header) as member:
                    while chunk := member.read(CHUNK_BYTES):
                        digest.update(chunk)
                        length += len(chunk)
                yield {
                    "archive_name": name,
                    "entry_name": header.orig_filename,
                    "content_bytes": length,
                    "content_sha256": digest.hexdigest(),
                }


def _fingerprint_comment(fingerprint: int) -> bytes:
    return f"entries {fingerprint}".encode()
