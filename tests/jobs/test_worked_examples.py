"""Test reports on small inputs against manually computed results. Unspecified columns default to null."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from shelfmark import jobs
from shelfmark.plans.samples import NOW
from tests.awkward import CUTOFF, NAN, write_tables
from tests.support import to_row_multiset

MAY, JUNE = (datetime(2025, month, 1, tzinfo=UTC) for month in (5, 6))


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def snapshots(branch: str, first_id: int, *commits: tuple) -> list[dict]:
    """Build a linear snapshot history for table a.t from (committed_at, data_files) tuples."""
    snapshot_ids = range(first_id, first_id + len(commits))
    snapshot_rows = [
        (n, n - 1 or None, branch, "a.t", "append", *commit)
        for n, commit in zip(snapshot_ids, commits)
    ]
    return rows(
        "snapshot_id parent_id branch table_name operation committed_at data_files",
        *snapshot_rows,
    )


FIRST_ASSET = (1, "roads", "s3a://m/r/1.jpg", [7, 7, None, 99], MAY)
FIRST_ANNOTATION = ("a", 1, "train", 10, [10, 11, 404])
CATALOGUE = {
    "assets": rows(
        "asset_id data_name uri sensor_id timestamp",
        *[FIRST_ASSET] * 2,
        (2, "roads", "s3a://m/r/1.jpg", [7], JUNE),
        (5, "Roads", "s3a://m/r/s/copy.jpg", None, None),
        (6, None, "s3a://m/empty", [7], None),
        (-1, None, "nowhere", [], None),
    ),
    "annotations": rows(
        "annotation_id asset_id split_name category_id category_ids",
        *[FIRST_ANNOTATION] * 2,
        ("b", 1, "train", 10, None),
        ("c", 2, "val", None, [None]),
        ("d", 4, "Train", 11, None),
        ("e", None, "test", None, None),
    ),
    "categories": rows(
        "category_id name supercategory",
        *[
            (10, "car", "vehicle"),
            (11, "vehicle", "thing"),
            (12, "x", "y"),
            (13, "y", "x"),
        ],
    ),
    "dataset_info": rows(
        "dataset_id data_name license_id",
        (1, "roads", 404),
        (2, "roads", 1),
        (3, "idle", None),
    ),
    "licenses": rows("license_id name", (1, "open")),
    "sensors": rows("sensor_id type", (7, "camera"), (8, None)),
    "splits": rows(
        "dataset_id split_name asset_ids count",
        *[(2, "test", [1, 1, None, 5, 3], 5)] * 2,
        (2, "valid", [2], 9),
        (None, None, None, 0),
    ),
    "annotate_user": rows(
        "user_id username organization", ("u10", "ada", "north"), ("u9", "ada", "south")
    ),
    "import_user": rows(
        "username import_time dataset_name",
        *[("ada", MAY, "roads")] * 2,
        ("ada", MAY, "idle"),
        ("ADA", None, None),
    ),
    "stored_objects": rows(
        "bucket object_name size_bytes last_modified content",
        ("m", "r/1.jpg", 65_536, MAY, b"same"),
        ("m", "r/s/copy.jpg", 131_072, JUNE, b"same"),
        ("m", "r/marker/", 0, NOW, b""),
        ("m", "empty", 0, MAY, b""),
        ("inbox", "new/a.JPG", 65_536, MAY, b"x"),
    ),
    "branch_edits": rows(
        "edit_id branch committed_at is_delete asset_id uri",
        *[(1, "main", JUNE, True, 1, None)] * 2,
        (2, "main", MAY, False, 1, "too late"),
        (3, "main", MAY, False, 9, "ours"),
        (4, "dev", MAY, False, 9, "theirs"),
        (5, "dev", MAY, False, 1, FIRST_ASSET[2]),
        (6, "dev", MAY, False, 20, "undone"),
        (7, "dev", MAY, True, 20, None),
        (8, "dev", MAY, True, 6, None),
    ),
    "table_snapshots": [
        *snapshots(
            "main",
            1,
            (MAY, ["old", "shared"]),
            (JUNE, ["old", "kept"]),
            (CUTOFF, ["kept"]),
        ),
        *snapshots("main", 4, *[(NOW, ["new"])] * 5),
        *snapshots("idle", 50, (MAY, ["shared", None])),
    ],
}

EXPECTED = {
    "asset_id_gaps": [(0, 0, 1, 0), (3, 4, 2, 1)],
    "assets_in_several_splits": [(1, "train", "test")],
    "branch_broken_references": [("main", 1, 2, 2)],
    "branch_diff": [
        *[
            ("main", 1, "deleted", None),
            ("main", 9, "added", None),
            ("dev", 9, "added", None),
        ],
        *[
            ("dev", 1, "changed", "data_name,sensor_id,timestamp"),
            ("dev", 6, "deleted", None),
        ],
    ],
    "branch_tables": [
        ("main", "a", "a.t", 8, NOW, 8, 1),
        ("idle", "a", "a.t", 1, MAY, 50, 1),
    ],
    "category_counts": [
        ("roads", "train", 10, "car", "vehicle", 2, 1),
        ("roads", "train", 11, "vehicle", "thing", 1, 1),
    ],
    "category_tree_counts": [
        *[("car", 1, 2, 1), ("vehicle", 2, 3, 2), ("thing", 2, 3, 2)],
        *[("x", 2, 0, 0), ("y", 2, 0, 0)],
    ],
    "clean_split_lists": [(2, "test", [1, 5], 2), (2, "valid", [2], 1)],
    "dangling_references": [
        *[
            ("annotations.asset_id", "4", 1),
            ("annotations.category_ids", "404", 2),
            ("splits.asset_ids", "3", 2),
        ],
        *[("assets.sensor_id", "99", 2), ("assets.data_name", "Roads", 1)],
        *[("dataset_info.license_id", "404", 1), ("import_user.username", "ADA", 1)],
    ],
    "dataset_summary": [
        ("roads", 2, "open", 2, 2, 3, 1, 65_536, MAY, JUNE),
        ("Roads", None, None, 1, 0, 0, 0, 131_072, None, None),
        ("idle", 3, None, 0, 0, 0, 0, 0, None, None),
    ],
    "expired_data_files": [("old", 2, JUNE)],
    "folder_sizes": [
        ("m", "", 3, 196_608, 0.188, JUNE),
        ("m", "r/", 2, 196_608, 0.188, JUNE),
        ("m", "r/s/", 1, 131_072, 0.125, JUNE),
        *[("inbox", folder, 1, 65_536, 0.062, MAY) for folder in ("", "new/")],
    ],
    "import_activity": [
        ("north", "2025-05", 2, 1, ["idle", "roads"]),
        (None, None, 1, 1, []),
    ],
    "import_restart": [("new", 1, 1, 1)],
    "list_branches": [
        ("main", 1, 8, 3, 2, NOW),
        ("dev", 0, 0, 5, 4, MAY),
        ("idle", 1, 1, 0, 0, MAY),
    ],
    "lookup_cardinality_check": [
        ("annotations", "1", 2, 3),
        ("assets", "roads", 2, 3),
        ("import_user", "ada", 2, 3),
    ],
    "merge_dry_run": [("dev", 1, "deleted_on_main"), ("dev", 9, "both_added")],
    "read_deep_page": [(3, "a", 1, None, "train", 10), (4, "b", 1, None, "train", 10)],
    "rebuild_splits_chunked": [(2, "train", [1], 1), (2, "valid", [2], 1)],
    "retention_summary": [("a.t", 2, 6, CUTOFF, 1)],
    "same_asset_groups": [(1, 1, 3), (2, 1, 3), (5, 1, 3), (6, 6, 1), (-1, -1, 1)],
    "semi_extract_list_key": [
        *[(1, "roads", None, FIRST_ASSET[2])] * 2,
        (5, "Roads", None, "s3a://m/r/s/copy.jpg"),
    ],
    "sensor_usage": [(7, "camera", 3, 1, 3, JUNE), (8, None, 0, 0, 0, None)],
    "snapshot_changes": [
        (snapshot_id, "main" if snapshot_id < 50 else "idle", "a.t", "append", *counts)
        for snapshot_id, counts in [
            *[
                (1, (2, 2, 0)),
                (2, (2, 1, 1)),
                (3, (1, 0, 1)),
                (4, (1, 1, 1)),
                (50, (1, None, None)),
            ],
            *((snapshot_id, (1, 0, 0)) for snapshot_id in range(5, 9)),
        ]
    ],
    "snapshot_lineage": [
        *((snapshot_id, 1, snapshot_id - 1, True) for snapshot_id in range(1, 9)),
        (50, 50, 0, False),
    ],
    "splits_audit": [
        (2, "test", 2, 0, 3, 1, 1),
        (2, "valid", 1, 1, 1, 0, 0),
        (None, None, 1, 0, 0, 0, 0),
    ],
    "store_reconciliation": [
        ("nowhere", "missing", 1, None),
        ("s3a://m/empty", "empty", 1, 0),
        ("s3a://inbox/new/a.JPG", "orphan", 0, 65_536),
    ],
    "stream_apply_edits": [
        tuple(
            map(
                edit.get,
                "branch asset_id edit_id committed_at is_delete data_name uri location".split(),
            )
        )
        for edit in CATALOGUE["branch_edits"][1:]
        if edit["edit_id"] not in (2, 6)
    ],
    "stream_load_annotations": [
        *[
            ("a", "table", 1, "roads"),
            ("b", "table", 1, "roads"),
            ("c", "table", 2, "roads"),
        ],
        *[("d", "quarantine", 4, None), ("e", "quarantine", None, None)],
    ],
    "stream_split_counts": [("roads", "train", 2, 1, 0), ("roads", "val", 1, 1, 1)],
}
OPTIONS = {
    "expired_data_files": {"now": NOW},
    "retention_summary": {"now": NOW},
    "read_deep_page": {"page_size": 2},
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, name):
    report_df = getattr(jobs, name)(
        spark, write_tables(tmp_path, CATALOGUE), **OPTIONS.get(name, {})
    )
    assert to_row_multiset(report_df) == to_row_multiset(EXPECTED[name])


def test_geometry_audit_detects_each_problem_type(spark, tmp_path):
    def make_box(*values) -> dict:
        return {"bbox2d": rows("x y width height coord_sys", values)[0]}

    cases = [
        (make_box(0, 0, 100.0000005, 50, "pixel"), []),
        (make_box(-1, 0, 5, 5, "Pixel"), []),
        (make_box(96, 0, 5, 5, "pixel"), ["box_outside"]),
        (make_box(0.5, 0, 0.6, 1, "relative"), ["box_outside"]),
        (make_box(-1, 0, 0, 5, "pixel"), ["bad_box"]),
        (
            make_box(NAN, 0, 5, 5, None) | {"polygon": {"points": [[0, 0], [1, 1]]}},
            ["bad_box", "short_polygon"],
        ),
        ({"bbox3d": {"center": [0, 0, 0]}}, ["bad_cuboid"]),
        ({"keypoints": {"points": [1, 2, 3], "num_joints": 2}}, ["bad_joints"]),
        ({"keypoints": {"num_joints": 0}, "file_ref": {"width": 100}}, []),
        ({"file_ref": {"height": 51}}, ["mask_size"]),
    ]
    annotations = rows(
        "annotation_id asset_id geometry",
        *((str(n), 1, shape) for n, (shape, _) in enumerate(cases)),
    )
    assets = rows("asset_id width height", (1, 100, 50))
    data = write_tables(tmp_path, {"annotations": annotations * 2, "assets": assets})
    expected = [
        (str(n), problem)
        for n, (_, problems) in enumerate(cases)
        for problem in problems
    ]
    assert to_row_multiset(jobs.geometry_audit(spark, data)) == to_row_multiset(
        expected
    )
