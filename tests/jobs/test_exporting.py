"""Read exports and archives with the standard library and compare them with a row-by-row reference implementation."""

from __future__ import annotations

import hashlib
import json
import math
import re
import zipfile
from collections import ChainMap, Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs
from shelfmark.errors import IncompleteExport, MissingTable
from shelfmark.plans.exporting.selections import EXPORTED_TABLES, restore
from shelfmark.sources import exports
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.exports import Export
from shelfmark.sources.inputs import InputFolder
from shelfmark.sources.schemas import TABLES
from tests.awkward import write_tables
from tests.support import (
    to_row_multiset,
    fail_first_task_attempt,
    get_final_plan,
    read_input_rows,
    drop_all_null_fields,
    to_records,
    read_stored_objects_by_uri,
)


def expected_related_rows(data: str, is_selected) -> dict[str, list[dict]]:
    def lookup_rows(table: str, key: str, values) -> list[dict]:
        key_values = set(values) - {None}
        return [row for row in read_input_rows(data, table) if row[key] in key_values]

    annotations = list(filter(is_selected, read_input_rows(data, "annotations")))
    assets = lookup_rows("assets", "asset_id", (row["asset_id"] for row in annotations))
    datasets = lookup_rows(
        "dataset_info", "data_name", (row["data_name"] for row in assets)
    )
    return {
        "annotations": annotations,
        "categories": lookup_rows(
            "categories", "category_id", (row["category_id"] for row in annotations)
        ),
        "assets": assets,
        "sensors": lookup_rows(
            "sensors",
            "sensor_id",
            (sensor for row in assets for sensor in row["sensor_id"] or ()),
        ),
        "dataset_info": datasets,
        "licenses": lookup_rows(
            "licenses", "license_id", (row["license_id"] for row in datasets)
        ),
    }


def has_type(annotation_type: str):
    return lambda row: row["annotation_type"] == annotation_type


def as_exported(value):
    if isinstance(value, dict):
        return {name: as_exported(field_value) for name, field_value in value.items()}
    if isinstance(value, list):
        return list(map(as_exported, value))
    if isinstance(value, datetime):
        return str(value.astimezone(UTC).replace(tzinfo=None))
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def count_json_rows(rows) -> Counter:
    return Counter(json.dumps(row, sort_keys=True, allow_nan=False) for row in rows)


def expected_json_rows(tables: dict[str, list[dict]]) -> dict[str, Counter]:
    return {
        name: count_json_rows(as_exported(drop_all_null_fields(rows)))
        for name, rows in tables.items()
        if rows
    }


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in folder.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]


def edition(spark, output: str) -> Path:
    return Path(output) / Export.open(spark, output).edition


def get_archives_path(spark, output: str) -> Path:
    return Path(Export.open(spark, output).archives.removeprefix("file://"))


def read_export_document(spark, output: str) -> dict[str, Counter]:
    document = json.loads(
        b"".join(
            part.read_bytes() for part in Export.open(spark, output).document_files()
        )
    )
    return {name: count_json_rows(rows) for name, rows in document.items() if rows}


def read_zip_entries(folder: Path) -> dict[tuple[str, str], bytes]:
    """Return entry contents keyed by archive and entry name.

    Fails on duplicate entry names within an archive, or on anything that isn't a valid ZIP file, such as a
    leftover temporary file.
    """
    entries = {}
    for path in folder.iterdir():
        with zipfile.ZipFile(path) as archive:
            assert len(set(archive.namelist())) == len(archive.namelist())
            entries |= {
                (path.name, name): archive.read(name) for name in archive.namelist()
            }
    return entries


@pytest.mark.parametrize("data", ["sample", "awkward"], indirect=True)
def test_json_rows_match_source_and_leave_unicode_unescaped(spark, data):
    records_by_table = defaultdict(list)
    for row in jobs.export_json_rows(spark, data).collect():
        record = json.loads(row.row_json)
        assert row.row_key == str(record[TABLES[row.table_name].key])
        assert not re.search(r"\\u(?!00[01])", row.row_json)
        records_by_table[row.table_name].append(record)
    assert {
        name: count_json_rows(rows) for name, rows in records_by_table.items()
    } == expected_json_rows(expected_related_rows(data, has_type("seg_poly")))


def test_export_by_ids_overwrites_previous_export(spark, frame, awkward, output):
    jobs.export_selection(spark, awkward, output=output)
    ids = [row["annotation_id"] for row in read_input_rows(awkward, "annotations")[:9]]
    selection = frame(
        "annotation_id string",
        *[(annotation_id,) for annotation_id in [*ids, ids[0], None, "unknown"]],
    )
    jobs.export_selection(spark, awkward, annotation_ids=selection, output=output)
    [version_path] = Path(output).glob("v*")
    written = {
        folder.name: count_json_rows(read_json_lines(folder))
        for folder in version_path.iterdir()
    }
    assert written == expected_json_rows(
        expected_related_rows(awkward, lambda row: row["annotation_id"] in ids)
    )


def test_export_from_another_run_is_logged_but_not_deleted(
    spark, empty, output, monkeypatch, caplog
):
    jobs.export_selection(spark, empty, output=output)
    previous_path = edition(spark, output)
    previous_path.mkdir(exist_ok=True)
    monkeypatch.setattr(exports, "_own_folders", {})
    jobs.export_selection(spark, empty, output=output)
    assert previous_path.exists() and previous_path.name in caplog.text
    assert [folder.url for folder in Export.open(spark, output).superseded()] == [
        f"file://{previous_path}"
    ]


@pytest.mark.parametrize("data", ["sample", "empty"], indirect=True)
def test_delivery_reports_every_record_and_file(spark, data):
    traffic_category_ids = {
        row["category_id"]
        for row in read_input_rows(data, "categories")
        if row["domain"] == "traffic"
    }
    expected_tables = expected_related_rows(
        data, lambda row: row["category_id"] in traffic_category_ids
    )
    files = read_stored_objects_by_uri(data)
    expected = Counter(
        (
            name,
            str(row[TABLES[name].key]),
            hashlib.sha256(file["content"]).hexdigest() if file else None,
        )
        for name, rows in expected_tables.items()
        for row in rows
        for file in [files.get(row.get("uri"))]
    )
    report = jobs.deliver_selection(spark, data).collect()
    assert {
        (row.table_name, row.row_key, row.content_sha256): row.copies for row in report
    } == expected
    entry_names = [row.entry_name for row in report if row.content_sha256]
    assert len(set(entry_names)) == len(entry_names)


def test_delivery_by_ids_overwrites_document_and_archives(
    spark, frame, awkward, output
):
    ids = [row["annotation_id"] for row in read_input_rows(awkward, "annotations")]
    document_path = f"{output}/picked.json"
    for selected_ids in (ids[40:], ids[:40]):
        selection = frame("annotation_id string", *zip(selected_ids))
        report = jobs.deliver_selection(
            spark, awkward, annotation_ids=selection, output=document_path
        )
    expected_tables = expected_related_rows(
        awkward, lambda row: row["annotation_id"] in selected_ids
    )
    files = read_stored_objects_by_uri(awkward)
    assert read_export_document(spark, document_path) == expected_json_rows(
        expected_tables
    )
    [_], [archives_path] = (
        Path(document_path).glob("v*"),
        Path(output, "picked_files").iterdir(),
    )
    assert all(
        archive.startswith("picked-") and "/" not in name
        for archive, name in read_zip_entries(archives_path)
    )
    entry_names = {
        int(row.row_key): row.entry_name
        for row in report.filter("table_name = 'assets'").collect()
    }
    stored_assets = [row for row in expected_tables["assets"] if row["uri"] in files]
    expected_contents = {
        entry_names[row["asset_id"]]: files[row["uri"]]["content"]
        for row in stored_assets
    }
    assert {
        name: content for (_, name), content in read_zip_entries(archives_path).items()
    } == expected_contents
    missing_ids = {
        row["asset_id"]
        for row in read_json_lines(edition(spark, document_path) / "missing_files")
    }
    assert missing_ids == {
        asset_id for asset_id, name in entry_names.items() if name is None
    }

    jobs.deliver_selection(
        spark,
        awkward,
        annotation_ids=selection,
        without_files=True,
        output=document_path,
    )
    assert not list(Path(output).rglob("*.zip"))


def test_related_table_is_empty_for_unmatched_keys_and_omitted_without_keys(
    spark, tmp_path
):
    box = {"annotation_id": "a", "annotation_type": "bbox2d", "asset_id": 404}
    report = jobs.export_selection(
        spark, write_tables(tmp_path, {"annotations": [box]})
    )
    assert to_row_multiset(report) == to_row_multiset(
        [
            ("annotations", 1, "annotation_id,asset_id,annotation_type"),
            ("assets", 0, ""),
        ]
    )


@pytest.mark.parametrize("data", ["awkward", "empty"], indirect=True)
def test_document_parts_concatenate_to_valid_json(spark, data, output):
    report = jobs.export_json_document(spark, data, output=output).orderBy("position")
    document = json.loads(
        b"".join(
            part.read_bytes() for part in Export.open(spark, output).document_files()
        )
    )
    assert [(name, len(rows)) for name, rows in document.items()] == report.drop(
        "position"
    ).collect()
    non_empty_tables = {
        name: count_json_rows(rows) for name, rows in document.items() if rows
    }
    assert non_empty_tables == expected_json_rows(
        expected_related_rows(data, has_type("multi_label"))
    )


def test_write_document_does_not_checkpoint_records(spark, output):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    assert Export.begin(spark, output).write_document(
        {"rows": spark.range(0, 100, 1, 4)}
    ) == {"rows": 100}
    assert set(checkpoint_dir.glob("*/*")) == paths_before


def test_write_document_preserves_duplicates_with_empty_partitions_and_task_retries(
    spark, output
):
    numbers = spark.range(0, 60, 1, 6)
    tables = {
        "mixed": numbers.filter("id >= 25").select((F.col("id") % 3).alias("n")),
        "alike": numbers.select(F.lit('航,"\\\n😀').alias("text")),
        "single": numbers.filter("id = 59"),
        "vacant": numbers.filter("id < 0"),
    }
    export = Export.begin(spark, output)
    row_counts = export.write_document(
        {name: fail_first_task_attempt(df) for name, df in tables.items()}
    )
    document = json.loads(
        b"".join(part.read_bytes() for part in export.document_files())
    )
    assert row_counts == {"mixed": 35, "alike": 60, "single": 1, "vacant": 0}
    assert {name: to_row_multiset(rows) for name, rows in document.items()} == {
        name: to_row_multiset(df) for name, df in tables.items()
    }


def test_each_dataset_partition_matches_standalone_export(spark, awkward, output):
    names = {
        row.data_name
        for row in jobs.export_per_dataset(spark, awkward, output=output).collect()
    }
    folders = {
        unquote(path.name.removeprefix("dataset=")): path
        for path in edition(spark, output).glob("dataset=*")
    }
    assert len(folders) == len(names) > 3
    for name in names:
        asset_ids = {
            row["asset_id"]
            for row in read_input_rows(awkward, "assets")
            if row["data_name"] == name
        }
        folder = (
            folders.get(name)
            or folders[f"__SHA256_{hashlib.sha256(name.encode()).hexdigest()}"]
        )
        written = {
            path.name.removeprefix("table="): count_json_rows(read_json_lines(path))
            for path in folder.iterdir()
        }
        assert written.pop("contents").total() == len(written)
        assert written == expected_json_rows(
            expected_related_rows(
                awkward, lambda row, asset_ids=asset_ids: row["asset_id"] in asset_ids
            )
        )


def test_path_unsafe_dataset_names_get_separate_partitions(spark, tmp_path, output):
    names = ["", "__HIVE_DEFAULT_PARTITION__", "long" * 80, "nul\x00"]
    tables = {
        "dataset_info": [
            {"dataset_id": n, "data_name": name, "is_public": True}
            for n, name in enumerate(names)
        ],
        "assets": [{"asset_id": n, "data_name": name} for n, name in enumerate(names)],
        "annotations": [
            {"annotation_id": str(n), "asset_id": n} for n in range(len(names))
        ],
    }
    jobs.export_per_dataset(spark, write_tables(tmp_path, tables), output=output)
    partition_values = {
        row["data_name"]: row["dataset"]
        for row in read_json_lines(edition(spark, output) / "datasets")
    }
    for name in names:
        folder = edition(spark, output) / f"dataset={partition_values[name]}"
        assert [
            record["data_name"] for record in read_json_lines(folder / "table=assets")
        ] == [name]


def test_exported_branch_changes_match_report(spark, awkward, output):
    report = jobs.export_branch_changes(spark, awkward, output=output)
    written = set()
    for folder in edition(spark, output).iterdir():
        name, action = (
            ("assets", "delete")
            if folder.name == "deleted_assets"
            else (folder.name, "put")
        )
        written |= {
            (name, str(record[TABLES[name].key]), action)
            for record in read_json_lines(folder)
        }
    assert written == set(to_row_multiset(report))


class TestRestore:
    def test_round_trip_restores_all_values_without_source_tables(
        self, spark, awkward, output
    ):
        jobs.export_selection(spark, awkward, output=f"{output}/export")
        jobs.restore_export(
            spark, {}, export=f"{output}/export", output=f"{output}/catalogue"
        )
        catalogue = Catalogue(spark, f"{output}/catalogue")
        restored = {
            table.name: to_records(catalogue.read(table)) for table in EXPORTED_TABLES
        }
        assert expected_json_rows(restored) == expected_json_rows(
            expected_related_rows(awkward, has_type("bbox2d"))
        )
        with pytest.raises(ValueError, match="empty tables"):
            restore(catalogue, f"{output}/export")

    def test_restores_single_dataset_partition_but_rejects_export_root(
        self, spark, awkward, output
    ):
        report = jobs.export_per_dataset(spark, awkward, output=f"{output}/export")
        name = (
            report.filter("data_name RLIKE '^[a-z0-9]{1,9}$'")
            .orderBy(F.desc("row_count"))
            .first()
            .data_name
        )
        catalogue = Catalogue(spark, f"{output}/catalogue")
        with pytest.raises(MissingTable, match="dataset's folder"):
            restore(catalogue, f"{output}/export")
        restore(catalogue, edition(spark, f"{output}/export") / f"dataset={name}")
        asset_ids = {
            row["asset_id"]
            for row in read_input_rows(awkward, "assets")
            if row["data_name"] == name
        }
        restored = {
            table.name: to_records(catalogue.read(table)) for table in EXPORTED_TABLES
        }
        assert expected_json_rows(restored) == expected_json_rows(
            expected_related_rows(awkward, lambda row: row["asset_id"] in asset_ids)
        )

    # The exported part file is intentionally corrupted.
    @pytest.mark.parametrize(
        ("content", "error", "message"),
        [
            (b'{"annotation_id": "a", "asset_i\n', Exception, "MALFORMED_RECORD"),
            (b"", IncompleteExport, "should hold"),
        ],
    )
    def test_corrupt_export_fails_without_creating_tables(
        self, spark, tmp_path, output, content, error, message
    ):
        data = write_tables(
            tmp_path,
            {"annotations": [{"annotation_id": "a", "annotation_type": "bbox2d"}]},
        )
        jobs.export_selection(spark, data, output=output)
        folder = edition(spark, output) / "annotations"
        for checksum in folder.glob(".*.crc"):
            checksum.unlink()
        max(folder.glob("part-*"), key=lambda part: part.stat().st_size).write_bytes(
            content
        )
        catalogue = Catalogue(spark, tmp_path / "catalogue")
        with pytest.raises(error, match=message):
            restore(catalogue, output)
        assert catalogue.latest().tables() == []


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
def test_bundles_contain_all_files_and_respect_size_limits(spark, data, output):
    files = read_stored_objects_by_uri(data)
    assets = {row["asset_id"]: row for row in read_input_rows(data, "assets")}
    report = jobs.bundle_assets(spark, data, output=output).collect()
    entries = read_zip_entries(get_archives_path(spark, output))
    missing_ids = [
        row["asset_id"]
        for row in read_json_lines(edition(spark, output) / "missing_files")
    ]
    assert sorted(missing_ids) == sorted(
        asset_id for asset_id, asset in assets.items() if asset["uri"] not in files
    )
    assert sorted([*missing_ids, *(row.asset_id for row in report)]) == sorted(assets)

    sizes_by_archive = defaultdict(list)
    for row in report:
        file = files[assets[row.asset_id]["uri"]]
        assert entries.pop((row.archive_name, row.entry_name)) == file["content"]
        assert row.content_sha256 == hashlib.sha256(file["content"]).hexdigest()
        assert (row.data_name, row.size_bytes) == (
            assets[row.asset_id]["data_name"],
            file["size_bytes"],
        )
        sizes_by_archive[row.data_name, row.archive_name].append(row.size_bytes)
    assert not entries
    assert len({archive for _, archive in sizes_by_archive}) == len(sizes_by_archive)
    assert all(
        sum(sizes) <= 2**30 or len(sizes) == 1 for sizes in sizes_by_archive.values()
    )
    for name, count in Counter(name for name, _ in sizes_by_archive).items():
        assert (
            count
            <= 1
            + sum(row.size_bytes for row in report if row.data_name == name) // 2**28
        )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
def test_files_are_exported_under_their_original_names(spark, data, output):
    files = read_stored_objects_by_uri(data)
    expected_tables = expected_related_rows(
        data, lambda row: row["split_name"] == "val"
    )
    assets = {row["asset_id"]: row for row in expected_tables["assets"]}
    report = jobs.export_with_files(spark, data, output=output).collect()
    entries = {
        name: content
        for (_, name), content in read_zip_entries(
            get_archives_path(spark, output)
        ).items()
    }
    assert sorted(row.asset_id for row in report) == sorted(assets)

    name_counts = Counter(row.wanted_name for row in report)
    extension_pattern = re.compile(r"(\.[^./]*)?\Z")
    for row in report:
        filename = assets[row.asset_id]["filename"]
        file = files.get(assets[row.asset_id]["uri"])
        if file is None:
            assert row == (row.asset_id, "missing", None, None, None)
            continue
        stem = extension_pattern.sub(
            "", str(row.asset_id) if filename is None else filename
        )
        assert (row.status, row.wanted_name) == (
            "ok",
            stem + extension_pattern.search(file["object_name"])[0],
        )
        assert (row.entry_name == row.wanted_name) == (
            row.wanted_name != "" and name_counts[row.wanted_name] == 1
        )
        assert entries.pop(row.entry_name) == file["content"]
        assert row.content_sha256 == hashlib.sha256(file["content"]).hexdigest()
    assert not entries
    for name, expected in expected_json_rows(expected_tables).items():
        assert (
            count_json_rows(read_json_lines(edition(spark, output) / name)) == expected
        )


def test_export_with_files_accepts_id_table_and_custom_archive_path(
    spark, frame, awkward, tmp_path, output
):
    ids = [row["annotation_id"] for row in read_input_rows(awkward, "annotations")[:20]]
    tables = ChainMap(
        {"picked": frame("annotation_id string", *zip(ids))},
        InputFolder(spark, awkward),
    )
    report = jobs.export_with_files(
        spark,
        tables,
        annotation_ids="picked",
        output=output,
        archives=f"{tmp_path}/zips",
    )
    assets = expected_related_rows(awkward, lambda row: row["annotation_id"] in ids)[
        "assets"
    ]
    entry_names = dict(report.select("asset_id", "entry_name").collect())
    assert entry_names.keys() == {row["asset_id"] for row in assets}
    assert {
        name for _, name in read_zip_entries(*(tmp_path / "zips").iterdir())
    } == set(entry_names.values()) - {None}


def test_bundle_with_unsafe_filenames_can_be_extracted(spark, tmp_path, output):
    names = ["../up.jpg", "航" * 200 + ".png", "tab\t.jpg"]
    file = {"bucket": "b", "object_name": "a.jpg", "size_bytes": 1, "content": b"x"}
    assets = [
        {"asset_id": 2**62 + n, "filename": name, "uri": "s3a://b/a.jpg"}
        for n, name in enumerate(names)
    ]
    jobs.bundle_assets(
        spark,
        write_tables(tmp_path, {"assets": assets, "stored_objects": [file]}),
        output=output,
    )
    with zipfile.ZipFile(next(get_archives_path(spark, output).iterdir())) as archive:
        archive.extractall(tmp_path / "unpacked")
    assert [path.suffix for path in (tmp_path / "unpacked").iterdir()] == [".jpg"] * 3
    filename_by_entry = {
        row["entry_name"]: row["filename"]
        for row in read_json_lines(edition(spark, output) / "archive_entries")
    }
    assert sorted(
        filename_by_entry[path.name] for path in (tmp_path / "unpacked").iterdir()
    ) == sorted(names)


def test_bundle_rerun_removes_archives_of_deleted_datasets(spark, tmp_path, output):
    file = {"bucket": "b", "object_name": "a.jpg", "size_bytes": 1, "content": b"x"}
    assets = [
        {"asset_id": n, "data_name": name, "uri": "s3a://b/a.jpg"}
        for n, name in enumerate(["stays", "goes"])
    ]
    for count in (2, 1):
        data = write_tables(
            tmp_path, {"assets": assets[:count], "stored_objects": [file]}
        )
        jobs.bundle_assets(spark, data, output=output)
    assert [path.name.split("-")[1] for path in Path(output).rglob("*.zip")] == [
        "stays"
    ]


def test_bundle_report_does_not_broadcast_archive_entries(spark, awkward):
    assert "Broadcast" not in get_final_plan(jobs.bundle_assets(spark, awkward))


def test_mask_bundle_rerun_does_not_rewrite_archives(spark, awkward, output):
    def get_archive_mtimes() -> dict[str, int]:
        return {
            path.name: path.stat().st_mtime_ns
            for path in get_archives_path(spark, output).iterdir()
        }

    first_report = to_row_multiset(jobs.bundle_masks(spark, awkward, output=output))
    first_mtimes = get_archive_mtimes()
    assert (
        to_row_multiset(jobs.bundle_masks(spark, awkward, output=output))
        == first_report
    )
    assert first_mtimes
    assert get_archive_mtimes() == first_mtimes
