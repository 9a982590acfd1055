"""Convert ARC files to WARC with payload deduplication.

The files are streamed twice. The first pass lists every capture's digest, from which Spark picks the original of
each payload. The second writes a WARC file for each ARC file. Payloads are never shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.web.arc import ArcRecord, parse_arc
from shelfmark.llm.web.files import (
    drafts_in,
    number_files,
    opened,
    split_http,
    write_records,
)
from shelfmark.llm.web.warc import format_record
from shelfmark.operators.combining import union_all
from shelfmark.operators.skew import join_skewed
from shelfmark.sources.locations import Location, arrow_location, resolve_location
from shelfmark.sources.tasks import map_records
from shelfmark.sources.workspace import restage, stage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES_SCHEMA = "file int, offset long, record_id string, url string, date string, http_headers string, digest string"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def convert_arc_to_warc(
    files: DataFrame,
    output: str | os.PathLike | Location,
    min_revisit_bytes: int = 100,
    original_by: Column | str = "date",
) -> DataFrame:
    """Write a gzipped WARC file to `output` for each plain or gzipped ARC file whose URL is in the `path` column.

    Returns one row per file with `source`, the output `path` and `n_records`. File descriptions become warcinfo
    records, HTTP and DNS captures become responses, and all others become resources. HTTP captures with identical
    payloads of at least `min_revisit_bytes` are deduplicated: one remains a response and the rest become revisits
    containing only their HTTP headers. The response is the capture that sorts first by `original_by`, which may
    reference `url`, `date` and `http_headers`. Nulls sort last, and ties are broken by the lowest record id.

    Record ids and file names are derived from the source path and offsets, so task retries and job reruns are
    idempotent. Null and duplicate paths are ignored. A corrupt file raises `MalformedArchive`.
    """
    spark = files.sparkSession
    numbered_files, num_partitions = number_files(files)
    captures = stage(
        _list_captures(
            numbered_files.repartitionById(num_partitions, "file"), min_revisit_bytes
        )
    )
    files_and_revisits = union_all(
        [numbered_files, _find_revisits(captures, original_by)]
    )
    output_dir = resolve_location(spark, output).make_folder()
    destination = output_dir.for_tasks()

    with drafts_in(output_dir) as staging_dir:

        def convert_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for _, file_rows in groupby(rows, itemgetter("file")):
                source = next(file_rows)["path"]
                target = destination / build_warc_filename(source)
                with opened(destination.at(source)) as stream:
                    record_count = write_records(
                        _convert_records(source, parse_arc(stream), file_rows),
                        staging_dir,
                        target,
                    )
                yield {"source": source, "path": target.url, "n_records": record_count}

        # The row holding a file's path has a null offset, so it sorts before that file's revisits.
        sorted_df = files_and_revisits.repartitionById(
            num_partitions, "file"
        ).sortWithinPartitions("file", "offset")
        return restage(
            map_records(
                sorted_df,
                convert_partition,
                "source string, path string, n_records long",
            ),
            captures,
        )


def build_warc_filename(source: str) -> str:
    """Derive the WARC file name from the ARC name, adding a hash of the full path to avoid name collisions."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", source.rpartition("/")[2], count=1)
    return f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"


def _list_captures(files: DataFrame, min_bytes: int) -> DataFrame:
    """List the HTTP captures that are eligible for deduplication."""
    storage = arrow_location(files.sparkSession, "")

    def read_captures(rows: Iterator[dict]) -> Iterator[dict]:
        for file in rows:
            with opened(storage.at(file["path"])) as stream:
                for record in parse_arc(stream):
                    http_headers, payload = split_http(record.content)
                    if http_headers and len(payload) >= min_bytes:
                        yield {
                            "file": file["file"],
                            "offset": record.offset,
                            "record_id": _record_id(file["path"], record),
                            "url": _encode_uri(record.url),
                            "date": _format_date(record),
                            "http_headers": http_headers.decode("latin-1"),
                            "digest": _digest(payload),
                        }

    return map_records(files, read_captures, _CAPTURES_SCHEMA)


def _find_revisits(captures: DataFrame, original_by: Column | str) -> DataFrame:
    """Return the `file` and `offset` of each duplicate capture, with the `original` whose payload it duplicates."""
    sort_key = F.struct(
        F.isnull(original_by), F.struct(original_by), "record_id", "url", "date"
    )
    digest_groups = captures.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("captures")
    )
    originals = digest_groups.filter("captures > 1").select(
        "digest",
        F.struct("first.record_id", "first.url", "first.date").alias("original"),
    )
    duplicates = join_skewed(
        captures.select("file", "offset", "record_id", "digest"),
        originals,
        "digest",
        "inner",
    )
    return duplicates.filter("record_id != original.record_id").select(
        "file", "offset", "original"
    )


def _convert_records(
    source: str, records: Iterator[ArcRecord], revisits: Iterator[dict]
) -> Iterator[bytes]:
    """Yield a WARC record for each ARC record. `revisits` must be sorted by offset."""
    revisit, warcinfo_id = next(revisits, None), None
    for record in records:
        record_id = _record_id(source, record)
        if record.describes_file:
            warcinfo_id = record_id
            fields, block = _build_warcinfo_record(source, record)
        elif revisit and revisit["offset"] == record.offset:
            fields, block = _build_capture_record(
                record, warcinfo_id, revisit["original"]
            )
            revisit = next(revisits, None)
        else:
            fields, block = _build_capture_record(record, warcinfo_id, None)
        common_fields = {
            "WARC-Record-ID": record_id,
            "WARC-Date": _format_date(record),
            "WARC-Block-Digest": _digest(block),
        }
        yield format_record(fields | common_fields, block)


def _build_warcinfo_record(source: str, record: ArcRecord) -> tuple[dict, bytes]:
    metadata = {
        "format": "WARC File Format 1.1",
        "converted-from": _encode_uri(record.url),
        "arc-version": record.version,
        "arc-description": _collapse_whitespace(record.content.decode("latin-1")),
    }
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": build_warc_filename(source),
        "Content-Type": "application/warc-fields",
    }
    return (
        fields,
        "".join(f"{name}: {value}\r\n" for name, value in metadata.items()).encode(),
    )


def _build_capture_record(
    record: ArcRecord, warcinfo_id: str, original: dict | None
) -> tuple[dict, bytes]:
    http_headers, payload = split_http(record.content)
    declared_type = (
        _collapse_whitespace(record.content_type) or "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "response" if http_headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": _encode_uri(record.url),
        "WARC-IP-Address": _collapse_whitespace(record.ip),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if http_headers else declared_type
        ),
        # ARC version 2 fields that have no WARC equivalent.
        "ARC-Result-Code": _collapse_whitespace(record.status),
        "ARC-Checksum": _collapse_whitespace(record.checksum),
        "ARC-Location": record.location and _encode_uri(record.location),
    }
    if original is None:
        return fields, record.content
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        },
        http_headers,
    )


def _record_id(source: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{record.offset}').urn}>"


def _format_date(record: ArcRecord) -> str:
    return record.date.isoformat().replace("+00:00", "Z")


def _encode_uri(url: str) -> str:
    return quote(url, _URI_PUNCTUATION, "latin-1")


def _collapse_whitespace(text: str | None) -> str | None:
    return text and " ".join(text.split())


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"
