"""Verify that each repair job writes the same tables as a Python reference implementation and is idempotent."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shelfmark import jobs
from shelfmark.errors import AmbiguousLookup
from shelfmark.plans import get_report_sql
from shelfmark.plans.repairs.duplicates import DISTINCT_ANNOTATIONS
from shelfmark.plans.samples import NOW
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.exports import Export
from shelfmark.sources.schemas import IMPORT_USER, LICENSES, TABLES
from tests.support import (
    to_row_multiset,
    read_input_rows,
    drop_all_null_fields,
    to_records,
    run_sql,
    create_table_df,
)


def map_column(rows: list[dict], column: str, transform) -> list[dict]:
    """Apply a function to each value in a column, element-wise for list values."""

    def map_value(value):
        return (
            list(map(transform, value)) if isinstance(value, list) else transform(value)
        )

    return [row | {column: map_value(row[column])} for row in rows]


def apply_reported_values(
    rows: list[dict], report: list[dict], key: str, *columns: str
) -> list[dict]:
    updates_by_key = {row[key]: {name: row[name] for name in columns} for row in report}
    return [row | updates_by_key[row[key]] for row in rows]


def exclude_rows(rows: list[dict], column: str, values: set) -> list[dict]:
    return [row for row in rows if row[column] not in values]


def update_from_lookup(before, report):
    return {
        "annotations": apply_reported_values(
            before["annotations"], report, "annotation_id", "split_name"
        )
    }


def relink_moved_files(before, report):
    return {
        "assets": apply_reported_values(before["assets"], report, "asset_id", "uri")
    }


def unify_categories(before, report):
    canonical_categories = {}
    for row in sorted(before["categories"], key=lambda row: row["category_id"]):
        canonical_categories.setdefault(
            (row["name"] or "").strip(" ").lower() or row["category_id"], row
        )
    annotations = apply_reported_values(
        before["annotations"], report, "annotation_id", "category_id", "category_ids"
    )
    return {
        "categories": list(canonical_categories.values()),
        "annotations": annotations,
    }


def fix_dataset_names(before, report):
    spellings = defaultdict(set)
    for row in before["dataset_info"]:
        if row["data_name"] is not None:
            spellings[row["data_name"].strip(" ").lower()].add(row["data_name"])

    def canonicalize_name(name):
        candidates = () if name is None else spellings[name.strip(" ").lower()]
        return min(candidates) if len(candidates) == 1 else name

    import_log = map_column(before["import_user"], "dataset_name", canonicalize_name)
    return {
        "assets": map_column(before["assets"], "data_name", canonicalize_name),
        "import_user": import_log,
    }


def boxes_to_pixels(before, report):
    boxes = {row.pop("annotation_id"): row for row in report if row.pop("converted")}

    def replace_box(row):
        box = boxes.get(row["annotation_id"])
        return row | {"geometry": row["geometry"] | {"bbox2d": box}} if box else row

    return {"annotations": list(map(replace_box, before["annotations"]))}


def merge_duplicate_assets(before, report):
    min_id_by_uri, canonical_ids = {}, {}
    for row in sorted(before["assets"], key=lambda row: row["asset_id"]):
        bucket, _, name = (row["uri"] or "").removeprefix("s3a://").partition("/")
        if bucket and name and row["uri"].startswith("s3a://"):
            canonical_ids[row["asset_id"]] = min_id_by_uri.setdefault(
                row["uri"], row["asset_id"]
            )
    return {
        "assets": exclude_rows(
            before["assets"], "asset_id", canonical_ids.keys() - canonical_ids.values()
        ),
        "annotations": map_column(
            before["annotations"],
            "asset_id",
            lambda old_id: canonical_ids.get(old_id, old_id),
        ),
        "splits": map_column(
            before["splits"],
            "asset_ids",
            lambda old_id: canonical_ids.get(old_id, old_id),
        ),
    }


def renumber_assets(before, report):
    new_ids = {
        old_id: new_id
        for new_id, old_id in enumerate(
            sorted({row["asset_id"] for row in before["assets"]})
        )
    }
    columns = {"assets": "asset_id", "annotations": "asset_id", "splits": "asset_ids"}
    return {
        name: map_column(before[name], column, new_ids.get)
        for name, column in columns.items()
    }


def withdraw_datasets(before, report):
    latest = {
        row["data_name"]: row
        for row in sorted(before["dataset_info"], key=lambda row: row["dataset_id"])
    }
    draft_names = {
        name
        for name, row in latest.items()
        if name is not None and row["status"] == "draft"
    }

    def get_draft_ids(table: str) -> set:
        return {
            row[TABLES[table].key]
            for row in before[table]
            if row["data_name"] in draft_names
        }

    return {
        "dataset_info": exclude_rows(before["dataset_info"], "data_name", draft_names),
        "assets": exclude_rows(before["assets"], "data_name", draft_names),
        "annotations": exclude_rows(
            before["annotations"], "asset_id", get_draft_ids("assets")
        ),
        "splits": exclude_rows(
            before["splits"], "dataset_id", get_draft_ids("dataset_info")
        ),
        "import_user": exclude_rows(before["import_user"], "dataset_name", draft_names),
    }


def refresh_import_log(before, report):
    return {
        "import_user": [[row[name] for name in IMPORT_USER.columns] for row in report]
    }


def rebuild_splits(before, report):
    return {"splits": report}


def apply_branch_edits(before, report):
    return {"assets": report}


def expire_snapshots(before, report):
    expired_ids = {row["snapshot_id"] for row in report if row["expired"]}
    return {
        "table_snapshots": exclude_rows(
            before["table_snapshots"], "snapshot_id", expired_ids
        )
    }


def expire_row_versions(before, report):
    distinct_edits = list(
        {row["edit_id"]: row for row in before["branch_edits"]}.values()
    )
    return {
        "branch_edits": exclude_rows(
            distinct_edits, "edit_id", {row["edit_id"] for row in report}
        )
    }


# Reference implementations: each takes the input tables and the result of the job's report SQL,
# and returns the expected output tables.
MANUALLY_TESTED_JOBS = (
    update_from_lookup,
    relink_moved_files,
    unify_categories,
    fix_dataset_names,
    boxes_to_pixels,
    merge_duplicate_assets,
    renumber_assets,
    withdraw_datasets,
    refresh_import_log,
    rebuild_splits,
    apply_branch_edits,
    expire_snapshots,
    expire_row_versions,
)


@pytest.mark.parametrize("by_hand", MANUALLY_TESTED_JOBS)
def test_repair_matches_reference_and_is_idempotent(spark, awkward, output, by_hand):
    job = getattr(jobs, by_hand.__name__)
    before = {name: read_input_rows(awkward, name) for name in TABLES}
    expected = {
        name: to_row_multiset(rows)
        for name, rows in by_hand(
            before, to_records(run_sql(get_report_sql(job), awkward))
        ).items()
    }
    assert all(expected[name] != to_row_multiset(before[name]) for name in expected)
    job_kwargs = {"now": NOW} if by_hand.__name__.startswith("expire") else {}
    for _ in range(2):
        job(spark, awkward, **job_kwargs, output=output)
        catalogue = Catalogue(spark, output)
        assert {
            name: to_row_multiset(catalogue[name]) for name in catalogue.tables()
        } == expected


def test_update_from_lookup_supports_arbitrary_tables_and_columns(spark, frame, output):
    licenses_df = create_table_df(
        spark,
        LICENSES,
        [{"license_id": 1, "name": "open"}, {"license_id": 2, "url": "kept"}],
    )
    lookup_df = frame(
        "title string, page string", ("open", "moved"), ("other", "unused")
    )
    tables = {
        "licenses": licenses_df,
        "moves": lookup_df,
        "twice": lookup_df.union(lookup_df),
    }
    job_kwargs = {
        "table": "licenses",
        "key": "name",
        "column": "url",
        "lookup_key": "title",
        "lookup_column": "page",
    }
    with pytest.raises(AmbiguousLookup):
        jobs.update_from_lookup(
            spark, tables, lookup="twice", **job_kwargs, output=output
        )
    updated_df = jobs.update_from_lookup(
        spark, tables, lookup="moves", **job_kwargs, output=output
    )
    assert to_row_multiset(updated_df) == to_row_multiset(
        [(1, "open", "moved"), (2, None, "kept")]
    )


def test_expiration_leaves_no_expired_records(spark, awkward, output):
    jobs.expire_snapshots(spark, awkward, now=NOW, output=output)
    jobs.expire_row_versions(spark, awkward, now=NOW, output=output)
    catalogue = Catalogue(spark, output)
    assert jobs.expire_snapshots(spark, catalogue, now=NOW).filter("expired").isEmpty()
    assert jobs.expire_row_versions(spark, catalogue, now=NOW).isEmpty()


def test_shape_deduplication_preserves_all_annotation_columns(spark, awkward, output):
    retained_ids = {
        row.annotation_id
        for row in jobs.keep_one_per_shape(spark, awkward, output=output).collect()
    }
    stored_df = (
        Catalogue(spark, output)
        .read(DISTINCT_ANNOTATIONS)
        .drop("id_count", "row_count")
    )
    input_rows = read_input_rows(awkward, "annotations", "annotation_id")
    assert to_row_multiset(stored_df) == to_row_multiset(
        [row for row in input_rows if row["annotation_id"] in retained_ids]
    )


def test_drop_all_null_columns_preserves_rows_and_values(spark, awkward, output):
    jobs.drop_all_null_columns(spark, awkward, output=output)
    export = Export.open(spark, output)
    rows_by_type = defaultdict(list)
    for row in read_input_rows(awkward, "annotations"):
        rows_by_type[row["annotation_type"]].append(row)
    folders = {
        table["value"]: export.folder / name for name, table in export.tables.items()
    }
    actual = {
        kind: to_row_multiset(spark.read.parquet(folder.url))
        for kind, folder in folders.items()
    }
    assert actual == {
        kind: to_row_multiset(drop_all_null_fields(rows))
        for kind, rows in rows_by_type.items()
    }
