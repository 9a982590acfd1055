"""Utilities for listing archive files, assigning them to tasks, and streaming their contents."""

from __future__ import annotations

import gzip
import io
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from shelfmark.errors import ShelfmarkError
from shelfmark.operators.numbering import assign_dense_ids
from shelfmark.sources.locations import ArrowLocation, Location, unique_name

GZIP_LEVEL = 4

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_READ_BYTES = 1 << 20
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class MalformedArchive(ShelfmarkError):
    """Raised when an archive can't be read completely, so records would otherwise be lost."""


def list_archives(
    spark: SparkSession, folder: str | os.PathLike, pattern: str
) -> DataFrame:
    """Recursively list the `path` of each file under `folder` whose name matches the glob `pattern`."""
    return spark.read.load(
        str(folder), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def number_files(files: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-null paths with zero-based `file` ids, and the partition count for one task per file."""
    numbered_files = assign_dense_ids(
        files.select("path").dropna().distinct(), -1, id_column="file"
    )
    return numbered_files.withColumn("file", numbered_files["file"].cast("int")), max(
        1, numbered_files.count()
    )


@contextmanager
def opened(file: ArrowLocation) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if gzipped. Format errors are re-raised with the file's URL."""
    with io.BufferedReader(file.open(), _READ_BYTES) as stream:
        try:
            yield (
                gzip.GzipFile(fileobj=stream, mode="rb")
                if stream.peek(2)[:2] == _GZIP_MAGIC
                else stream
            )
        except (MalformedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise MalformedArchive(f"{file.url}: {error}") from error


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes in chunks, so a corrupt length can't allocate more memory than the data needs."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise MalformedArchive(
            f"the last record lacks {remaining} of its {length} declared bytes"
        )
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a response into headers (with the status and blank lines) and payload. Non-HTTP content is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _END_OF_HTTP_HEADERS.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


@contextmanager
def drafts_in(folder: Location) -> Iterator[ArrowLocation]:
    """Create a hidden staging directory and remove it on exit, including any partial files left by failed tasks."""
    staging_dir = (folder / unique_name("_drafts")).make_folder()
    try:
        yield staging_dir.for_tasks()
    finally:
        staging_dir.remove_folder()


def write_records(
    records: Iterable[bytes],
    staging_dir: ArrowLocation,
    target: ArrowLocation,
    level: int = GZIP_LEVEL,
) -> int:
    """Write `target` atomically with one gzip member per record, and return the record count."""
    temp_file = staging_dir / unique_name("draft")
    record_count = 0
    with temp_file.create() as sink:
        for record in records:
            sink.write(zlib.compress(record, level, _GZIP_WINDOW))
            record_count += 1
    temp_file.move_to(target)
    return record_count
