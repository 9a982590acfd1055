"""Test streaming jobs across micro-batches and restarts."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs
from shelfmark.plans import get_report_sql
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.schemas import ANNOTATIONS, ASSETS, BRANCH_EDITS, STORED_OBJECTS
from shelfmark.streaming.annotations import (
    QUARANTINE,
    SPLIT_COUNTS,
    follow_annotations,
    follow_split_counts,
)
from shelfmark.streaming.edits import LATEST_EDITS, follow_edits
from shelfmark.streaming.state import deduplicate_within_batches
from shelfmark.streaming.uploads import (
    UPLOAD_VOLUME,
    follow_upload_volume,
    follow_uploads,
)
from tests.support import to_row_multiset, read_input_rows, run_sql, create_table_df


def june_timestamp(day: int) -> datetime:
    return datetime(2025, 6, day, 0, 30, tzinfo=UTC)


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Provide a helper that appends source rows, runs a stream until they are processed, and returns the catalogue."""
    assets_df = create_table_df(
        spark,
        ASSETS,
        [{"asset_id": asset_id, "data_name": "roads"} for asset_id in (4, 5, 5)],
    )
    catalogue = Catalogue(spark, output).create({ASSETS: assets_df})
    landing_path = str(tmp_path / "landing")

    def run_stream(start_query, table, *rows: dict) -> Catalogue:
        create_table_df(spark, table, list(rows)).coalesce(1).write.mode(
            "append"
        ).parquet(landing_path)
        start_query(
            spark.readStream.schema(table.ddl).parquet(landing_path), catalogue
        ).awaitTermination()
        return catalogue.latest()

    return run_stream


def remove_last_checkpoint_commit(output: str) -> None:
    """Simulate a crash between the catalogue commit and the checkpoint commit."""
    last_commit = max(Path(output).glob("_streams/*/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
def test_streaming_registration_matches_batch_import(spark, data):
    stream_result = jobs.stream_register_assets(spark, data).toArrow()
    batch_result = run_sql(get_report_sql(jobs.import_assets), data)
    for columns in (["uri", "data_name", "filename"], ["asset_id"]):
        assert to_row_multiset(stream_result.select(columns)) == to_row_multiset(
            batch_result.select(columns)
        )


def test_ids_are_contiguous_after_each_batch(deliver, output):
    def register_uploads(*names: str) -> dict:
        uploads = [{"bucket": "inbox", "object_name": f"set/{name}"} for name in names]
        assets_df = deliver(follow_uploads, STORED_OBJECTS, *uploads).read(ASSETS)
        return to_row_multiset(
            assets_df.filter("data_name = 'set'").select("filename", "asset_id")
        )

    assert register_uploads("c.jpg", "c.jpg", "b.mp4", "notes.txt") == to_row_multiset(
        [("b.mp4", 6), ("c.jpg", 7)]
    )
    remove_last_checkpoint_commit(output)
    assert register_uploads("a.png", "c.jpg") == to_row_multiset(
        [("b.mp4", 6), ("c.jpg", 7), ("a.png", 8)]
    )


def test_annotations_are_written_intact_and_exactly_once_on_batch_replay(
    deliver, awkward, output
):
    rows = read_input_rows(awkward, "annotations")
    deliver(follow_annotations, ANNOTATIONS, *rows[:400])
    remove_last_checkpoint_commit(output)
    catalogue = deliver(follow_annotations, ANNOTATIONS, *rows[300:])
    distinct_rows = read_input_rows(awkward, "annotations", "annotation_id")
    assert to_row_multiset(catalogue.read(ANNOTATIONS)) == to_row_multiset(
        [row for row in distinct_rows if row["asset_id"] in (4, 5)]
    )
    assert to_row_multiset(catalogue.read(ANNOTATIONS)) + to_row_multiset(
        catalogue.read(QUARANTINE).drop("verdict")
    ) == to_row_multiset(distinct_rows)


def test_split_counts_are_published_after_each_batch(deliver, output):
    def update_split_counts(*rows: tuple) -> list:
        annotations = [
            dict(zip(("annotation_id", "asset_id", "category_id"), row)) for row in rows
        ]
        return (
            deliver(follow_split_counts, ANNOTATIONS, *annotations)
            .read(SPLIT_COUNTS)
            .collect()
        )

    assert update_split_counts(("a", 5, None), ("b", 5, 1), ("c", 404, 1)) == [
        ("roads", None, 2, 1, 1)
    ]
    remove_last_checkpoint_commit(output)
    assert update_split_counts(("a", 5, None), ("d", 5, 1), ("e", 4, None)) == [
        ("roads", None, 4, 2, 2)
    ]


def test_stream_respects_state_partitions_and_preserves_session_config(
    spark, deliver, output
):
    original_conf = spark.conf.getAll
    deliver(
        partial(follow_annotations, state_partitions=3),
        ANNOTATIONS,
        {"annotation_id": "a"},
    )
    assert {
        path.parent.name for path in Path(output).glob("_streams/*/state/0/*/*.zip")
    } == {"0", "1", "2"}
    assert spark.conf.getAll == original_conf


def test_late_edit_does_not_restore_deleted_row(deliver):
    def apply_edits(*rows: tuple) -> dict:
        edits = [
            dict(
                zip(("edit_id", "branch", "committed_at", "is_delete", "asset_id"), row)
            )
            for row in rows
        ]
        return to_row_multiset(
            deliver(follow_edits, BRANCH_EDITS, *edits)
            .read(LATEST_EDITS)
            .select("edit_id")
        )

    assert apply_edits(
        (1, "main", june_timestamp(9), True, 4),
        (2, "other", june_timestamp(1), False, 4),
    ) == to_row_multiset([(1,), (2,)])
    assert apply_edits(
        (3, "main", june_timestamp(8), False, 4),
        (4, "main", june_timestamp(1), False, 5),
    ) == to_row_multiset([(1,), (2,), (4,)])


def test_batch_rewrites_only_affected_partitions(deliver):
    base_edit = {
        "branch": "main",
        "committed_at": june_timestamp(1),
        "is_delete": False,
    }
    low_id_edit, high_id_edit = (
        {"edit_id": n, "asset_id": n * 10**9} | base_edit for n in range(2)
    )
    folders_before = set(
        deliver(follow_edits, BRANCH_EDITS, low_id_edit, high_id_edit).folders(
            LATEST_EDITS
        )
    )
    folders_after = set(
        deliver(follow_edits, BRANCH_EDITS, low_id_edit | {"edit_id": 5}).folders(
            LATEST_EDITS
        )
    )
    assert (
        len(folders_before),
        len(folders_after),
        len(folders_before & folders_after),
    ) == (2, 2, 1)


def test_late_file_updates_daily_totals(deliver):
    def update_daily_totals(*rows: tuple) -> dict:
        files = [dict(zip(STORED_OBJECTS.columns, ("inbox", *row))) for row in rows]
        return to_row_multiset(
            deliver(follow_upload_volume, STORED_OBJECTS, *files)
            .read(UPLOAD_VOLUME)
            .drop("bucket")
        )

    last_day_totals = (date(2025, 6, 30), 1, 7, 0, 7)
    assert update_daily_totals(
        ("a", 5, june_timestamp(1)), ("b", 7, june_timestamp(30))
    ) == to_row_multiset([(date(2025, 6, 1), 1, 5, 0, 5), last_day_totals])
    assert update_daily_totals(
        ("c", 0, june_timestamp(1)), ("d/", 0, june_timestamp(1))
    ) == to_row_multiset([(date(2025, 6, 1), 2, 5, 1, 5), last_day_totals])


def test_skewed_key_is_deduplicated_within_batches_before_shuffle(spark):
    keys_df = spark.range(0, 60_000, 1, 2).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    deduplicated_keys = deduplicate_within_batches(keys_df, "key").toArrow()["key"]
    assert (len(deduplicated_keys), deduplicated_keys.null_count) == (40_006, 6)


def test_annotation_stream_has_one_shuffle_and_no_python_udfs(deliver, capsys):
    def run_and_explain(stream_df, catalogue):
        query = follow_annotations(stream_df, catalogue)
        query.awaitTermination()
        query.explain()
        return query

    deliver(run_and_explain, ANNOTATIONS, {"annotation_id": "a", "asset_id": 4})
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan
        and plan.count("Exchange") == 1
        and "Arrow" not in plan
    )
