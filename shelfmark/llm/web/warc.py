"""Read and write WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.web.files import (
    MalformedArchive,
    number_files,
    opened,
    read_exactly,
    split_http,
)
from shelfmark.sources.locations import arrow_location
from shelfmark.sources.tasks import map_records

RECORDS_PER_BATCH = 256

# Header fields that `read_warc` exposes as top-level columns.
_HEADER_FIELDS_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_TERMINATOR = b"\r\n\r\n"


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise MalformedArchive(f"a record starts with {line[:40]!r}")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchive(
                f"record {fields.get('warc-record-id')} declares no length"
            )
        block = read_exactly(stream, int(fields["content-length"]))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise MalformedArchive(
                f"record {fields.get('warc-record-id')} doesn't end at its declared length"
            )
        yield fields, block


def read_warc(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files whose URLs are in the `path` column, returning one row per record.

    The columns are `path`, all header `fields`, `http_headers` and `payload`, plus `record_id`, `record_type`, `url`,
    `payload_digest`, `refers_to` and `date` extracted from the header. Each task streams one file. Null and
    duplicate paths are ignored, and a corrupt file raises `MalformedArchive`.
    """
    storage = arrow_location(files.sparkSession, "")

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file in rows:
            with opened(storage.at(file["path"])) as stream:
                for fields, block in parse_warc(stream):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    http_headers, payload = (
                        split_http(block) if is_http else (b"", block)
                    )
                    yield {
                        "path": file["path"],
                        "fields": fields,
                        "http_headers": http_headers,
                        "payload": payload,
                    }

    numbered_files, num_partitions = number_files(files)
    schema = (
        "path string, fields map<string, string>, http_headers binary, payload binary"
    )
    records_df = map_records(
        numbered_files.repartitionById(num_partitions, "file"),
        read_partition,
        schema,
        RECORDS_PER_BATCH,
    )
    header_columns = {
        column: F.col("fields")[name]
        for column, name in _HEADER_FIELDS_BY_COLUMN.items()
    }
    return records_df.withColumns(
        header_columns | {"date": F.col("fields")["warc-date"].try_cast("timestamp")}
    )
