"""Test the catalogue state after load and import jobs."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pytest

from shelfmark import jobs
from shelfmark.plans import get_report_sql
from shelfmark.plans.importing.labels import QUARANTINED_LINES
from shelfmark.plans.importing.uploads import register_uploads
from shelfmark.plans.loading.screening import get_quarantine_table
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import InputFolder
from shelfmark.sources.schemas import (
    ANNOTATIONS,
    ASSETS,
    CATEGORIES,
    DATASET_INFO,
    IMPORT_USER,
    SPLITS,
    TABLES,
)
from tests.awkward import write_tables
from tests.support import (
    to_row_multiset,
    read_input_rows,
    to_records,
    run_sql,
    create_table_df,
)


def is_contiguous_after(ids, existing_ids) -> bool:
    ids = sorted(ids)
    start_id = max(existing_ids, default=-1) + 1
    return bool(ids) and ids == list(range(start_id, start_id + len(ids)))


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.load_annotations_checked, ANNOTATIONS), (jobs.load_assets_checked, ASSETS)],
)
def test_every_row_is_loaded_or_quarantined_once_and_unchanged(
    spark, awkward, output, job, table
):
    job(spark, awkward, output=output)
    statuses = dict(job(spark, awkward, output=output).collect())
    catalogue = Catalogue(spark, output)
    expected = [
        row | {"verdict": statuses[row[table.key]]}
        for row in read_input_rows(awkward, table.name, table.key)
    ]
    valid_rows = [row | {"verdict": "ok"} for row in to_records(catalogue.read(table))]
    assert to_row_multiset(valid_rows) + to_row_multiset(
        catalogue.read(get_quarantine_table(table))
    ) == to_row_multiset(expected)
    assert len(set(statuses.values())) == 7


def test_failed_load_creates_no_tables(spark, tmp_path, output):
    with pytest.raises(Exception, match="asset_id must not be null"):
        jobs.load_assets_checked(
            spark,
            write_tables(tmp_path, {"assets": [{"filename": "no id"}]}),
            output=output,
        )
    assert Catalogue(spark, output).tables() == []


@pytest.mark.parametrize("data", ["sample", "awkward"], indirect=True)
def test_retry_matches_fresh_load_of_repaired_rows(spark, tmp_path, data, output):
    report = jobs.retry_quarantined(spark, data, output=output)
    catalogue = Catalogue(spark, output)
    corrected_names = {
        row["asset_id"]: row["data_name"]
        for row in to_records(run_sql(get_report_sql(jobs.fix_dataset_names), data))
    }
    raw = {name: read_input_rows(data, name) for name in TABLES}
    repaired = raw | {
        "assets": [
            row | {"data_name": corrected_names[row["asset_id"]]}
            for row in raw["assets"]
        ]
    }

    def simulate_load(job, table, tables: dict) -> dict:
        """Return validation statuses by key and drop invalid rows from `tables` in place."""
        statuses = dict(
            to_row_multiset(
                run_sql(get_report_sql(job), write_tables(tmp_path, tables))
            ).keys()
        )
        tables[table.name] = [
            row for row in tables[table.name] if statuses[row[table.key]] == "ok"
        ]
        return statuses

    expected = []
    for job, table in (
        (jobs.load_assets_checked, ASSETS),
        (jobs.load_annotations_checked, ANNOTATIONS),
    ):
        old_statuses, new_statuses = simulate_load(job, table, raw), simulate_load(
            job, table, repaired
        )
        expected += [
            (table.name, str(key), old_statuses[key], new_statuses[key])
            for key in old_statuses
            if old_statuses[key] != "ok"
        ]
        assert to_row_multiset(catalogue.read(table)) == to_row_multiset(
            list(to_row_multiset(repaired[table.name]))
        )
        rejected_rows = [
            (key, status) for key, status in new_statuses.items() if status != "ok"
        ]
        assert to_row_multiset(
            catalogue.read(get_quarantine_table(table)).select(table.key, "verdict")
        ) == to_row_multiset(rejected_rows)
    assert to_row_multiset(report) == to_row_multiset(expected)


def test_retry_loads_quarantined_rows_once_dataset_exists_unless_id_conflicts(
    spark, tmp_path, output
):
    point_cloud = {
        "data_name": "Roads ",
        "filename": "a",
        "uri": "s3a://b/a",
        "source_type": "point_cloud",
        "point_count": 1,
    }
    tables = {
        "assets": [point_cloud | {"asset_id": asset_id} for asset_id in (1, 2)],
        "annotations": [
            {
                "annotation_id": "a",
                "asset_id": 1,
                "annotation_type": "multi_label",
                "category_id": 5,
            }
        ],
        "categories": [{"category_id": 5}],
    }
    assert (
        jobs.retry_quarantined(
            spark, write_tables(tmp_path, tables), output=output
        ).count()
        == 3
    )
    catalogue = Catalogue(spark, output)
    catalogue.commit(
        catalogue.appending(
            DATASET_INFO,
            create_table_df(
                spark, DATASET_INFO, [{"dataset_id": 0, "data_name": "roads"}]
            ),
        ),
        catalogue.appending(
            ASSETS,
            create_table_df(spark, ASSETS, [{"asset_id": 2, "data_name": "newer"}]),
        ),
    )
    assert to_row_multiset(
        jobs.retry_quarantined(spark, tmp_path, output=output)
    ) == to_row_multiset(
        [
            ("assets", "1", "unknown_dataset", "ok"),
            ("assets", "2", "unknown_dataset", "id_taken"),
            ("annotations", "a", "unknown_asset", "ok"),
        ]
    )
    assert to_row_multiset(
        catalogue.latest().read(ASSETS).select("asset_id", "data_name")
    ) == to_row_multiset([(1, "roads"), (2, "newer")])


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.import_assets, ASSETS), (jobs.import_categories, CATEGORIES)],
)
def test_import_assigns_sequential_ids_and_is_idempotent(
    spark, awkward, output, job, table
):
    existing_rows = read_input_rows(awkward, table.name)
    added_rows = [
        {name: row.get(name) for name in table.columns}
        for row in to_records(job(spark, awkward, output=output))
    ]
    assert is_contiguous_after(
        (row[table.key] for row in added_rows),
        (row[table.key] for row in existing_rows),
    )
    assert job(spark, awkward, output=output).isEmpty()
    assert to_row_multiset(Catalogue(spark, output).read(table)) == to_row_multiset(
        existing_rows + added_rows
    )


def test_imports_valid_lines_as_pixel_boxes_and_quarantines_invalid_lines(
    spark, tmp_path, output
):
    # Synthetic label file; the last two lines are intentionally invalid.
    lines = (
        b"a.jpg,,CAR ,1,2,3.5,4\na.jpg,,CAR ,1,2,3.5,4\na.jpg,val,boat,1,2,3,4\ncut,off"
    )
    tables = {
        "stored_objects": [{"bucket": "b", "object_name": "d/l.csv", "content": lines}],
        "assets": [
            {"asset_id": asset_id, "uri": "s3a://b/d/a.jpg"} for asset_id in (8, 3)
        ],
        "categories": [{"category_id": 5, "name": " car"}],
        "annotations": [{"annotation_id": "earlier"}],
    }
    jobs.import_annotations(spark, write_tables(tmp_path, tables), output=output)
    catalogue = Catalogue(spark, output)
    added_df = catalogue.read(ANNOTATIONS).filter("annotation_id != 'earlier'")
    assert catalogue.read(ANNOTATIONS).count() == 3
    assert len({uuid.UUID(row.annotation_id) for row in added_df.collect()}) == 2
    box = (
        "undef",
        3,
        "bbox2d",
        5,
        None,
        ((1.0, 2.0, 3.5, 4.0, "pixel"), None, None, None, None),
    )
    assert to_row_multiset(added_df.drop("annotation_id")) == to_row_multiset(
        [box, box]
    )
    rejected_lines = [
        (3, "a.jpg,val,boat,1,2,3,4", "unknown_label"),
        (4, "cut,off", "malformed"),
    ]
    assert to_row_multiset(
        catalogue.read(QUARANTINED_LINES).drop("file_path")
    ) == to_row_multiset(rejected_lines)

    tables["categories"].append({"category_id": 6, "name": "boat"})
    jobs.import_annotations(spark, write_tables(tmp_path, tables), output=output)
    latest_catalogue = catalogue.latest()
    assert to_row_multiset(
        latest_catalogue.added_since(catalogue.version, ANNOTATIONS).select(
            "category_id"
        )
    ) == to_row_multiset([(6,)])
    assert latest_catalogue.added_since(catalogue.version, QUARANTINED_LINES).isEmpty()


def test_dataset_import_populates_all_tables_in_single_commit(spark, awkward, output):
    report = {
        row.data_name: row
        for row in jobs.import_dataset(
            spark, awkward, user="ada", output=output
        ).collect()
    }
    assert jobs.import_dataset(spark, awkward, output=output).isEmpty()
    catalogue = Catalogue(spark, output)
    assert catalogue.version == 2

    def get_added_rows(table) -> list:
        return catalogue.added_since(1, table).collect()

    def get_existing_ids(table) -> list[int]:
        return [row[table.key] for row in read_input_rows(awkward, table.name)]

    assert is_contiguous_after(
        (row.asset_id for row in get_added_rows(ASSETS)), get_existing_ids(ASSETS)
    )
    assert is_contiguous_after(
        (row.dataset_id for row in get_added_rows(DATASET_INFO)),
        get_existing_ids(DATASET_INFO),
    )
    expected_datasets = [
        (name, row.dataset_id, "draft", "ada")
        for name, row in report.items()
        if row.is_new
    ]
    actual_datasets = [
        (row.data_name, row.dataset_id, row.status, row.contributor)
        for row in get_added_rows(DATASET_INFO)
    ]
    assert to_row_multiset(actual_datasets) == to_row_multiset(expected_datasets)
    assert to_row_multiset(
        [(row.dataset_name, row.username) for row in get_added_rows(IMPORT_USER)]
    ) == to_row_multiset([(name, "ada") for name in report])

    dataset_by_asset = {
        row.asset_id: report[row.data_name].dataset_id for row in get_added_rows(ASSETS)
    }
    asset_ids_by_split = defaultdict(set)
    for row in get_added_rows(ANNOTATIONS):
        if split := {"train": "train", "val": "valid", "test": "test"}.get(
            row.split_name
        ):
            asset_ids_by_split[dataset_by_asset[row.asset_id], split].add(row.asset_id)
    assert asset_ids_by_split
    assert to_row_multiset(get_added_rows(SPLITS)) == to_row_multiset(
        [(*split, sorted(ids), len(ids)) for split, ids in asset_ids_by_split.items()]
    )
    assert len(get_added_rows(ANNOTATIONS)) == sum(
        row.annotations_added for row in report.values()
    )
    assert {row.status for row in get_added_rows(QUARANTINED_LINES)} == {
        "malformed",
        "unknown_file",
    }


def test_incremental_import_does_not_duplicate_or_quarantine_imported_lines(
    spark, tmp_path, output
):
    # Synthetic label file; the second line references a late-arriving file.
    lines = b"a.jpg,train,car,1,2,3,4\nb.jpg,test,car,1,2,3,4"
    objects = [{"bucket": "inbox", "object_name": "d/l.csv", "content": lines}]
    for name in ("d/a.jpg", "d/b.jpg"):
        objects.append({"bucket": "inbox", "object_name": name})
        jobs.import_dataset(
            spark, write_tables(tmp_path, {"stored_objects": objects}), output=output
        )
    catalogue = Catalogue(spark, output)
    assert to_row_multiset(
        catalogue.read(ANNOTATIONS).select("asset_id", "split_name")
    ) == to_row_multiset([(0, "train"), (1, "test")])
    assert to_row_multiset(
        catalogue.read(QUARANTINED_LINES).select("line_no", "status")
    ) == to_row_multiset([(2, "unknown_file")])


def test_resumed_import_preserves_ids_and_logs_original_user(spark, awkward, output):
    inputs = InputFolder(spark, awkward)
    interrupted_catalogue = Catalogue(spark, output).create(
        {ASSETS: None, IMPORT_USER: None}
    )
    register_uploads(interrupted_catalogue, inputs["stored_objects"], "first")
    registered_assets = to_records(interrupted_catalogue.read(ASSETS))
    assert is_contiguous_after((row["asset_id"] for row in registered_assets), [])

    jobs.import_uploads(spark, inputs, user="second", output=output)
    resumed_catalogue = interrupted_catalogue.latest()
    assert to_row_multiset(resumed_catalogue.read(ASSETS)) == to_row_multiset(
        registered_assets
    )
    import_log = resumed_catalogue.read(IMPORT_USER).select("dataset_name", "username")
    assert to_row_multiset(import_log) == to_row_multiset(
        list({(row["data_name"], "first") for row in registered_assets})
    )
