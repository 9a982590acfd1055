"""Test job sequences on a shared catalogue: each job gets the same input but builds on the previous job's output."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from shelfmark import jobs
from shelfmark.plans.samples import NOW
from shelfmark.sources.catalogue import Catalogue
from tests.awkward import write_tables
from tests.support import to_row_multiset, read_input_rows


def make_upload_row(name: str, content: bytes = b"") -> dict:
    return {"bucket": "inbox", "object_name": name, "content": content}


def test_sequential_jobs_build_on_previous_output(spark, frame, tmp_path, output):
    labels = make_upload_row(
        "d/l.csv",
        b"".join(
            b"%s.jpg,train,car,1,2,3,4\n" % name for name in (b"a", b"b", b"c", b"z")
        ),
    )
    edit = {"edit_id": 1, "branch": "main", "committed_at": NOW, "is_delete": False}
    input_tables = {
        "assets": [{"asset_id": 5, "data_name": "old", "filename": "old.jpg"}] * 2,
        "categories": [{"category_id": 1, "name": "car"}],
        "splits": [{"dataset_id": 9, "split_name": "test", "asset_ids": [5, 5, 404]}],
        "stored_objects": [
            make_upload_row("d/a.jpg"),
            make_upload_row("d/b.jpg"),
            make_upload_row("d/c.jpg"),
            labels,
        ],
        "branch_edits": [
            edit | {"asset_id": 1, "data_name": "d", "filename": "edited.jpg"}
        ],
    }
    data = write_tables(tmp_path, input_tables)

    def read_sorted_column(table: str, column: str) -> list:
        return sorted(
            row[0] for row in Catalogue(spark, output)[table].select(column).collect()
        )

    jobs.create_catalogue(spark, data, output=output)
    jobs.import_dataset(spark, data, members_per_list=2, output=output)
    assert read_sorted_column("assets", "asset_id") == [5, 5, 6, 7, 8]
    assert read_sorted_column("splits", "asset_ids") == [[5, 5, 404], [6, 7], [8]]

    jobs.clean_split_lists(spark, data, output=output)
    assert read_sorted_column("splits", "asset_ids") == [[5], [6, 7], [8]]

    jobs.renumber_assets(spark, data, output=output)
    assert (
        read_sorted_column("splits", "asset_ids"),
        read_sorted_column("annotations", "asset_id"),
    ) == ([[0], [1, 2], [3]], [1, 2, 3])

    write_tables(
        tmp_path,
        input_tables
        | {
            "stored_objects": [
                *input_tables["stored_objects"],
                make_upload_row("d/z.jpg"),
            ]
        },
    )
    jobs.import_assets(spark, data, output=output)
    jobs.import_annotations(spark, data, output=output)
    assert read_sorted_column("annotations", "asset_id") == [1, 2, 3, 4]

    jobs.rebuild_splits(spark, data, output=output)
    assert read_sorted_column("splits", "asset_ids") == [[1, 2, 3, 4]]

    jobs.apply_branch_edits(spark, data, output=output)
    assert read_sorted_column("assets", "filename") == [
        "b.jpg",
        "c.jpg",
        "edited.jpg",
        "old.jpg",
        "z.jpg",
    ]

    lookup_tables = {
        "fixes": frame("line_no int, status string", (4, "imported later"))
    }
    job_kwargs = {
        "table": "quarantined_label_lines",
        "key": "line_no",
        "column": "status",
        "lookup": "fixes",
    }
    jobs.update_from_lookup(spark, lookup_tables, **job_kwargs, output=output)
    assert read_sorted_column("quarantined_label_lines", "status") == ["imported later"]


def test_snapshot_expiration_is_cumulative_across_branches_and_tables(
    spark, tmp_path, output
):
    branch_table_pairs = [("main", "a.t"), ("dev", "a.t"), ("dev", "a.u")] * 8
    snapshots = [
        {
            "snapshot_id": n,
            "branch": branch,
            "table_name": table,
            "committed_at": datetime(2025, 9, 1, tzinfo=UTC),
        }
        for n, (branch, table) in enumerate(branch_table_pairs)
    ]
    data = write_tables(tmp_path, {"table_snapshots": snapshots})
    jobs.expire_snapshots(spark, data, output=output)
    jobs.expire_snapshots(spark, data, branch="dev", tables="a.t", output=output)
    retained_df = Catalogue(spark, output)["table_snapshots"].select(
        "branch", "table_name"
    )
    assert to_row_multiset(retained_df) == {
        ("main", "a.t"): 5,
        ("dev", "a.t"): 5,
        ("dev", "a.u"): 8,
    }


def expected_curation_report(data: str) -> Counter:
    """Compute the expected report rows, assigning IDs to uploads in URI order."""
    assets = sorted(
        read_input_rows(data, "assets", "asset_id"), key=lambda asset: asset["asset_id"]
    )
    new_ids, unique_assets = {}, {}
    for asset in assets:
        dedup_key = (
            asset["uri"]
            if re.fullmatch("s3a://[^/]+/.+", asset["uri"] or "", re.DOTALL)
            else asset["asset_id"]
        )
        canonical_asset = unique_assets.setdefault(
            dedup_key,
            (asset["asset_id"], asset["uri"], len(unique_assets), asset["data_name"]),
        )
        new_ids[asset["asset_id"]] = canonical_asset[2]
    annotations = read_input_rows(data, "annotations", "annotation_id")
    split_assignments = [
        (new_ids.get(row["asset_id"]), row["split_name"]) for row in annotations
    ]

    objects = read_input_rows(data, "stored_objects")
    inbox = {
        row["object_name"]: row["content"]
        for row in objects
        if row["bucket"] == "inbox"
    }
    uploads = {}
    for name in sorted(inbox):
        is_media = "/" in name and name.lower().endswith(
            (".jpg", ".png", ".mp4", ".pcd")
        )
        if is_media and f"s3a://inbox/{name}" not in unique_assets:
            uploads[name] = (
                None,
                f"s3a://inbox/{name}",
                len(unique_assets) + len(uploads),
                name.split("/")[0],
            )
    for name in (name for name in inbox if name.endswith(".csv")):
        for line in re.split("\r?\n", inbox[name].decode(errors="replace")):
            label_match = re.fullmatch(
                r"([^,]*),([^,]*),[^,]*(,-?[0-9]+(\.[0-9]+)?){4}", line
            )
            if (
                label_match
                and (media_path := name[: name.rfind("/") + 1] + label_match[1])
                in uploads
            ):
                split_assignments.append((uploads[media_path][2], label_match[2]))

    known_datasets, splits = {
        row["data_name"] for row in read_input_rows(data, "dataset_info")
    } - {None}, defaultdict(set)
    known_datasets |= {dataset for *_, dataset in uploads.values()}
    for asset_id, split in split_assignments:
        splits[asset_id] |= {"valid" if split == "val" else split} & {
            "train",
            "valid",
            "test",
        }
    annotation_counts = Counter(asset_id for asset_id, _ in split_assignments)
    return Counter(
        (
            old_id,
            uri,
            new_id,
            annotation_counts[new_id],
            ",".join(sorted(splits[new_id])) if dataset in known_datasets else "",
        )
        for old_id, uri, new_id, dataset in [*unique_assets.values(), *uploads.values()]
    )


@pytest.mark.parametrize("data", ["sample", "empty"], indirect=True)
def test_curate_catalogue_matches_reference(spark, data):
    assert to_row_multiset(
        jobs.curate_catalogue(spark, data)
    ) == expected_curation_report(data)


def test_curate_catalogue_is_idempotent(spark, awkward, output):
    assert to_row_multiset(
        jobs.curate_catalogue(spark, awkward, output=output)
    ) == expected_curation_report(awkward)
    snapshot = Catalogue(spark, output)
    jobs.curate_catalogue(spark, awkward, output=output)
    assert all(
        to_row_multiset(snapshot.latest()[name]) == to_row_multiset(snapshot[name])
        for name in snapshot.latest().tables()
    )
