"""Tests that ARC to WARC conversion preserves captures. All archives are synthetic; some are deliberately malformed."""

from __future__ import annotations

import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmark.llm.web.arc import parse_arc
from shelfmark.llm.web.conversion import convert_arc_to_warc
from shelfmark.llm.web.files import MalformedArchive, list_archives
from shelfmark.llm.web.warc import format_record, parse_warc, read_warc
from tests.support import to_records

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HTTP_REDIRECT_HEADER = b"HTTP/1.0 302\n\n"
HTML_PAYLOAD = (
    "<p>é</p>\r\n\r\nWARC/1.1\r\nhttp://example.org/ 0 19990101000000 text/html 5\n".encode()
    * 3
)
LARGE_PAYLOAD = bytes(range(256)) * 12_000


def make_arc_record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode("latin-1") + content + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://old.arc 0 19960923142103 text/plain",
        b"1 0 Example Crawl\nURL IP-address Archive-date\n",
    ),
    make_arc_record(
        "http://example.org/a page é 192.0.2.1 19961104142103 text/html; charset=utf-8",
        HTTP_OK_HEADER + HTML_PAYLOAD,
    ),
    make_arc_record(
        "http://example.org/99 0.0.0.0 199611041421 text/html",
        HTTP_OK_HEADER + HTML_PAYLOAD[:99],
    ),
    make_arc_record(
        "http://example.org/100 0.0.0.0 19961104 text/html",
        HTTP_OK_HEADER + HTML_PAYLOAD[:100],
    ),
    make_arc_record(
        "dns:example.org 192.0.2.53 19961104142103 text/dns",
        b"example.org. 60 IN A 192.0.2.1",
    ),
    make_arc_record(
        "ftp://example.org/copy 192.0.2.1 19950101000000 no-type", HTML_PAYLOAD
    ),
    make_arc_record("http://example.org/empty 192.0.2.1 19961104142103 no-type", b""),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://new.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 new.arc",
        b"2 0 Example Crawl\nURL\n",
    ),
    make_arc_record(
        "http://example.org/later 192.0.2.2 20010203040506 text/html 302 abc /moved 90 new.arc",
        HTTP_REDIRECT_HEADER + HTML_PAYLOAD,
    ),
    make_arc_record(
        "http://example.org/99b 192.0.2.2 20010203040506 text/html 200 - - 1 new.arc",
        HTTP_OK_HEADER + HTML_PAYLOAD[:99],
    ),
    make_arc_record(
        "http://example.org/100b 192.0.2.2 20010203040506 text/html 200 - - 2 new.arc",
        HTTP_OK_HEADER + HTML_PAYLOAD[:100],
    ),
    make_arc_record(
        "http://example.org/large 192.0.2.2 20010203040506 image/png 200 - - 3 new.arc",
        HTTP_OK_HEADER + LARGE_PAYLOAD,
    ),
]


@pytest.fixture(scope="module")
def legacy(tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("legacy")
    for name, content in {
        "1996": b"".join(ARC_V1_RECORDS),
        "100% 2001": b"".join(map(gzip.compress, ARC_V2_RECORDS)),
    }.items():
        (archive_dir / name).mkdir()
        (archive_dir / name / "crawl.arc").write_bytes(content)
    return archive_dir


def test_parses_headers_using_current_arc_version():
    archive_bytes = b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS)
    parsed = list(parse_arc(io.BytesIO(archive_bytes)))
    assert [record.version for record in parsed] == [1] * 7 + [2] * 5
    assert [record.offset for record in parsed] == [
        archive_bytes.index(raw_record)
        for raw_record in ARC_V1_RECORDS + ARC_V2_RECORDS
    ]
    assert (parsed[1].content, parsed[1].date) == (
        HTTP_OK_HEADER + HTML_PAYLOAD,
        datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC),
    )
    assert (parsed[1].url, parsed[1].content_type) == (
        "http://example.org/a page é",
        "text/html; charset=utf-8",
    )
    assert parsed[1].ip == "192.0.2.1"
    assert (parsed[3].date, parsed[3].ip, parsed[5].content_type) == (
        datetime(1996, 11, 4, tzinfo=UTC),
        None,
        None,
    )
    assert (parsed[8].status, parsed[8].checksum, parsed[8].location) == (
        "302",
        "abc",
        "/moved",
    )
    assert list(parse_arc(io.BytesIO())) == []


@pytest.mark.parametrize(
    "content, complaint",
    [
        (ARC_V1_RECORDS[1], "no description"),
        (ARC_V1_RECORDS[0].replace(b"1 0 Ex", b"3 0 Ex"), "no description"),
        (ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1][:-10], "lacks 9"),
        (
            ARC_V1_RECORDS[0] + b"http://example.org/ 0 19961104142103 text/html -5\n",
            "declares no length",
        ),
        (
            ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1].replace(b"19961104", b"19961304"),
            "impossible date",
        ),
        (ARC_V2_RECORDS[0] + ARC_V1_RECORDS[2], "no header of version 2"),
    ],
)
def test_rejects_malformed_archives(content, complaint):
    with pytest.raises(MalformedArchive, match=complaint):
        list(parse_arc(io.BytesIO(content)))


def test_formats_and_parses_warc_record():
    raw_record = format_record(
        {"WARC-Type": "resource", "WARC-IP-Address": None}, b"abc"
    )
    assert (
        raw_record
        == b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    with_folded_header = raw_record.replace(b"resource", b"two\r\n lines")
    assert list(parse_warc(io.BytesIO(with_folded_header))) == [
        ({"warc-type": "two lines", "content-length": "3"}, b"abc")
    ]
    with pytest.raises(MalformedArchive, match="declared length"):
        list(parse_warc(io.BytesIO(raw_record.replace(b": 3", b": 2"))))


def test_conversion_preserves_captures_and_deduplicates_payloads(spark, legacy, output):
    converted_df = convert_arc_to_warc(list_archives(spark, legacy, "*.arc"), output)
    assert sorted(row["n_records"] for row in to_records(converted_df)) == [5, 7]
    records = to_records(read_warc(list_archives(spark, output, "*.warc.gz")))
    assert len({row["record_id"] for row in records}) == 12
    for row in records:
        block = row["http_headers"] + row["payload"]
        assert (
            dict(row["fields"])["warc-block-digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )

    captures = {
        row["url"].rpartition("/")[2]: row
        for row in records
        if row["record_type"] != "warcinfo"
    }
    assert {
        name: (row["record_type"], row["payload"]) for name, row in captures.items()
    } == {
        "a%20page%20%E9": ("response", HTML_PAYLOAD),
        "later": ("revisit", b""),
        "99": ("response", HTML_PAYLOAD[:99]),
        "99b": ("response", HTML_PAYLOAD[:99]),
        "100": ("response", HTML_PAYLOAD[:100]),
        "100b": ("revisit", b""),
        "large": ("response", LARGE_PAYLOAD),
        "dns:example.org": ("response", b"example.org. 60 IN A 192.0.2.1"),
        "copy": ("resource", HTML_PAYLOAD),
        "empty": ("resource", b""),
    }
    original = captures["a%20page%20%E9"]
    revisit = captures["later"]
    assert (revisit["refers_to"], revisit["http_headers"]) == (
        original["record_id"],
        HTTP_REDIRECT_HEADER,
    )
    assert (
        revisit["payload_digest"]
        == original["payload_digest"]
        == f"sha256:{hashlib.sha256(HTML_PAYLOAD).hexdigest()}"
    )
    assert revisit["date"] == datetime(2001, 2, 3, 4, 5, 6, tzinfo=UTC)
    assert {*revisit["fields"]} >= {
        ("warc-refers-to-date", "1996-11-04T14:21:03Z"),
        ("arc-location", "/moved"),
    }


def test_conversion_is_idempotent(spark, frame, legacy, output):
    files_df = list_archives(spark, legacy, "*.arc")
    convert_arc_to_warc(files_df, output)
    before = {path.name: path.read_bytes() for path in Path(output).iterdir()}
    dirty_files_df = (
        files_df.union(files_df)
        .union(frame("path string", (None,)))
        .withColumns({"file": F.lit("x"), "offset": F.lit(1)})
    )
    assert convert_arc_to_warc(dirty_files_df, output).count() == len(before) == 2
    assert {path.name: path.read_bytes() for path in Path(output).iterdir()} == before


def test_original_by_selects_response_among_tied_duplicates(frame, tmp_path, output):
    duplicates = [
        make_arc_record(
            f"http://example.org/{n % 500} 0 20000101000000 text/html",
            HTTP_OK_HEADER + HTML_PAYLOAD,
        )
        for n in range(1_000)
    ]
    (tmp_path / "copies.arc").write_bytes(b"".join([ARC_V1_RECORDS[0], *duplicates]))
    files_df = frame("path string", ((tmp_path / "copies.arc").as_uri(),))
    priority = F.when(F.col("url").endswith("/77"), 1)
    records = to_records(
        read_warc(convert_arc_to_warc(files_df, output, original_by=priority))
    )
    [response] = [row for row in records if row["record_type"] == "response"]
    assert response["url"] == "http://example.org/77"
    assert [row["refers_to"] for row in records if row["record_type"] == "revisit"] == [
        response["record_id"]
    ] * 999


def test_empty_input_and_truncated_archive_write_no_output(frame, tmp_path, output):
    assert read_warc(convert_arc_to_warc(frame("path string"), output)).collect() == []
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(b"".join(ARC_V1_RECORDS))[:-30])
    with pytest.raises(PySparkException, match="cut.arc.gz"):
        convert_arc_to_warc(
            frame("path string", ((tmp_path / "cut.arc.gz").as_uri(),)), output
        )
    assert list(Path(output).iterdir()) == []
