"""Parser for ARC, the web archive format that preceded WARC (Burner and Kahle, 1996).

A record consists of a header line ending in the content length, the content, and a line feed. The first record
describes the file. Its content starts with the format version, which determines the header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from shelfmark.llm.web.files import MalformedArchive, read_exactly

MAX_HEADER_BYTES = 1 << 20

# Header patterns by version. Crawlers may leave spaces in URLs and content types, so matching anchors on the date.
_COMMON_FIELDS = (
    r"(?P<url>.+?) (?P<ip>[^ ]+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*)"
)
_HEADERS = {
    1: re.compile(_COMMON_FIELDS + r" \d+"),
    2: re.compile(
        _COMMON_FIELDS
        + r" (?P<status>[^ ]+) (?P<checksum>[^ ]+) (?P<location>[^ ]+) [^ ]+ [^ ]+ \d+"
    ),
}
_FILE_DESCRIPTION = "filedesc:"
_NULL_MARKERS = ("", "-", "no-type", "0", "0.0.0.0")


class ArcRecord(NamedTuple):
    """An ARC record. `offset` is in uncompressed bytes, headers are decoded as Latin-1, and absent fields are None."""

    offset: int
    version: int
    content: bytes
    date: datetime
    url: str
    ip: str | None
    content_type: str | None
    status: str | None = None
    checksum: str | None = None
    location: str | None = None

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILE_DESCRIPTION)


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of one or more concatenated ARC files. An empty file yields no records."""
    version, position = None, 0
    while line := stream.readline(MAX_HEADER_BYTES):
        offset, position = position, position + len(line)
        if not line.strip():
            continue
        header = line.strip().decode("latin-1")
        length = header.rpartition(" ")[2]
        if not (line.endswith(b"\n") and length.isdecimal()):
            raise MalformedArchive(
                f"the header line at byte {offset} declares no length"
            )
        content = read_exactly(stream, int(length))
        position += len(content)
        if header.startswith(_FILE_DESCRIPTION):
            version = next(
                (
                    candidate
                    for candidate in _HEADERS
                    if content.startswith(b"%d " % candidate)
                ),
                None,
            )
        if version is None:
            raise MalformedArchive(
                f"no description of version 1 or 2 comes before byte {position}"
            )
        yield _build_record(offset, version, header, content)


def _build_record(offset: int, version: int, header: str, content: bytes) -> ArcRecord:
    if not (match := _HEADERS[version].fullmatch(header)):
        raise MalformedArchive(
            f"the line at byte {offset} is no header of version {version}"
        )
    fields = match.groupdict()
    url = fields.pop("url")
    timestamp = fields.pop("date").ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}Z")
    except ValueError as error:
        raise MalformedArchive(
            f"the header at byte {offset} has the impossible date {timestamp}"
        ) from error
    optional_fields = {
        name: None if value in _NULL_MARKERS else value
        for name, value in fields.items()
    }
    return ArcRecord(offset, version, content, date, url, **optional_fields)
