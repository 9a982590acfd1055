"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from shelfmark import cli, jobs
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import InputFolder
from shelfmark.streaming.edits import LATEST_EDITS
from tests.support import to_row_multiset, read_input_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name, settings: spark)


def test_every_job_is_a_command_with_a_description():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and getattr(jobs, name).__doc__ for name in jobs.__all__
    )


def test_timestamps_default_to_utc():
    assert (
        cli.moment("2025-06-01T08:00+08:00")
        == cli.moment("2025-06-01")
        == datetime(2025, 6, 1, tzinfo=UTC)
    )
    assert cli.build_parser().parse_args(
        ["expire_snapshots", "--now", "2025-06-01"]
    ).now == cli.moment("2025-06-01")


def test_passes_options_to_job_and_writes_report(spark, sample, output):
    options = [
        "--table",
        "sensors",
        "--order-by",
        "name",
        "--page",
        "2",
        "--page-size",
        "7",
    ]
    assert (
        cli.main(["read_page", "--from-folder", sample, *options, "--report", output])
        == 0
    )
    expected_df = jobs.read_page(
        spark, sample, table="sensors", order_by="name", page=2, page_size=7
    )
    assert to_row_multiset(spark.read.parquet(output)) == to_row_multiset(expected_df)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "has_duplicates --keys notes.topic notes.topic,n",
            [("notes", "topic", True), ("notes", "topic,n", False)],
        ),
        (
            "has_null --columns notes.topic notes.n",
            [("notes", "topic", True), ("notes", "n", False)],
        ),
        ("column_max --columns notes.n", [("notes", "n", 7, 8)]),
        (
            "group_collect --table notes --group-by topic --column n",
            [("a", [2, 7], 2), (None, [2], 1)],
        ),
        ("keep_one_per_key --table notes --key topic", [("a", 2), (None, 2)]),
        ("read_page --table notes --order-by n --page 2 --page-size 1", [(2, "a", 2)]),
        ("read_page_after --table notes --order-by n --after 2 a", [(1, "a", 7)]),
        (
            "assign_dense_ids --table notes --order-by n --start 10",
            [(11, None, 2), (12, "a", 2), (13, "a", 7)],
        ),
        (
            "page_index --table notes --key n --page-size 2",
            [(1, 2, 2, 2), (2, 7, 7, 1)],
        ),
        ("duplicate_keys --key notes.n", [(2, 2)]),
        (
            "group_collect_chunked --table notes --group-by topic --column n --chunk-size 1",
            [("a", 1, [2], 1), ("a", 2, [7], 1), (None, 1, [2], 1)],
        ),
    ],
)
def test_generic_jobs_accept_any_table(
    spark, frame, tmp_path, output, command, expected
):
    frame("topic string, n int", ("a", 7), ("a", 2), (None, 2)).write.parquet(
        f"{tmp_path}/notes.parquet"
    )
    assert (
        cli.main([*command.split(), "--from-folder", str(tmp_path), "--report", output])
        == 0
    )
    assert to_row_multiset(spark.read.parquet(output)) == to_row_multiset(expected)


def test_imported_folder_is_readable_from_catalogue(tmp_path, output, capsys):
    dataset_dir = tmp_path / "inbox" / "harbour"
    dataset_dir.mkdir(parents=True)
    (dataset_dir / "a.jpg").write_bytes(b"picture")
    (dataset_dir / "labels.csv").write_text(
        "a.jpg,train,boat,1,2,3,4\nlost.jpg,train,boat,1,2,3,4\n"
    )
    assert cli.main(["create_catalogue", "--empty", "--output", output]) == 0
    assert (
        cli.main(
            [
                "import_dataset",
                "--from-bucket",
                f"inbox={dataset_dir.parent}",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert cli.main(["semi_extract", "--from-catalogue", output]) == 0
    assert "s3a://inbox/harbour/a.jpg" in capsys.readouterr().out
    quarantine_options = [
        "--table",
        "quarantined_label_lines",
        "--order-by",
        "line_no",
        "--page",
        "1",
    ]
    assert cli.main(["read_page", *quarantine_options, "--from-catalogue", output]) == 0
    assert "lost.jpg" in capsys.readouterr().out


def test_job_reads_from_branch(spark, awkward, output):
    options = [
        "--key",
        "asset_id",
        "--from-folder",
        awkward,
        "--from-branch",
        "review",
        "--report",
        output,
    ]
    assert cli.main(["keep_one_per_key", *options]) == 0
    assert to_row_multiset(spark.read.parquet(output)) == to_row_multiset(
        jobs.assets_as_of(spark, awkward, branch="review")
    )


def test_job_does_not_start_if_report_cannot_be_written(spark, tmp_path, output):
    assert (
        cli.main(
            [
                "create_catalogue",
                "--empty",
                "--output",
                output,
                "--report",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert Catalogue(spark, output).tables() == []


def test_unresolved_column_prints_one_line_error(sample, capsys):
    assert (
        cli.main(["has_null", "--from-folder", sample, "--columns", "assets.url"]) == 1
    )
    assert "`uri`" in capsys.readouterr().err.splitlines()[-1]


def test_stream_processes_available_files(spark, tmp_path, awkward, output):
    source_dir = str(tmp_path / "arrivals")
    InputFolder(spark, awkward)["branch_edits"].repartition(2).write.parquet(source_dir)
    assert (
        cli.main(
            [
                "follow_edits",
                "--arrivals",
                source_dir,
                "--files-per-batch",
                "1",
                "--output",
                output,
            ]
        )
        == 0
    )
    catalogue = Catalogue(spark, output)
    edited_keys = {
        (edit["branch"], edit["asset_id"])
        for edit in read_input_rows(awkward, "branch_edits")
    }
    assert (
        catalogue.mark(LATEST_EDITS.name),
        catalogue.read(LATEST_EDITS).count(),
    ) == (1, len(edited_keys))


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ([], "holds the table annotations"),
        (["--from-branch", "main"], "have no branch 'main'"),
        (["--from-catalogue", "/no/such/catalogue"], "nothing is stored there"),
    ],
)
def test_invalid_inputs_print_error_message(capsys, options, complaint):
    assert cli.main(["group_collect", *options]) == 1
    assert complaint in capsys.readouterr().err
