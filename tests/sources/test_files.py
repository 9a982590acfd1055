"""Tests for shared directories, file listings, downloads, zip archives and label files."""

from __future__ import annotations

import hashlib
import io
import pickle
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs
from shelfmark.errors import SharedDirectoryNotConfigured
from shelfmark.plans import get_report_sql
from shelfmark.plans.common import build_file_lookup
from shelfmark.session import changed_settings, map_in_parallel
from shelfmark.sources import label_files, objects
from shelfmark.sources.archives import read_archives, write_archives
from shelfmark.sources.label_files import read_label_lines
from shelfmark.sources.locations import arrow_location, resolve_location
from shelfmark.sources.schemas import STORED_OBJECTS
from shelfmark.sources.workspace import (
    scratch_folder,
    get_checkpoint_folder,
    short_lived_scratch,
    stage,
)
from tests.support import (
    to_row_multiset,
    diff_tables,
    max_task_row_fraction,
    run_sql,
    create_table_df,
)

FILES = {
    "top.jpg": b"top",
    "a/same.png": b"first",
    "a/b/same.png": b"second" * 400_000,
    "a/_hidden": b"underscore",
    "a/.dot/x 100%.jpg": b"dot",
    "ab/航.mp4": b"",
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tree")
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "a" / "vacant").mkdir()
    return str(root)


@pytest.fixture(scope="module")
def listing(spark, tree):
    return objects.list_folder(spark, tree, "media")


class TestSharedFolder:
    def test_stage_writes_to_session_checkpoint_folder(self, spark):
        files = stage(spark.range(3)).inputFiles()
        assert files
        assert all(spark.conf.get("spark.checkpoint.dir") in name for name in files)

    def test_scratch_cleanup_deletes_only_folders_created_in_scope(self, spark):
        staged_df = stage(spark.range(3))
        with short_lived_scratch():
            folders = map_in_parallel(
                spark,
                lambda purpose: scratch_folder(spark, purpose).make_folder(),
                ["a", "b"],
            )
        assert not any(folder.exists() for folder in folders)
        assert staged_df.count() == 3

    def test_cluster_requires_shared_directory(self):
        with pytest.raises(SharedDirectoryNotConfigured):
            get_checkpoint_folder(SimpleNamespace(conf={"spark.master": "yarn"}))

    @pytest.mark.parametrize(
        "job", [jobs.unify_categories, jobs.bundle_resume, jobs.stream_upload_volume]
    )
    def test_jobs_support_hadoop_only_checkpoint_filesystem(self, spark, awkward, job):
        checkpoint_uri = "viewfs://cluster/shared/scratch"
        with changed_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with changed_settings(spark, {"spark.checkpoint.dir": checkpoint_uri}):
                assert not diff_tables(
                    job(spark, awkward).toArrow(), run_sql(get_report_sql(job), awkward)
                )
        assert len(resolve_location(spark, checkpoint_uri).subfolders()) == 1

    def test_s3_options_are_serialized_for_tasks_but_omitted_from_repr(self, spark):
        # Dummy endpoint and secret key for this test.
        s3_conf = {
            "spark.hadoop.fs.s3a.endpoint": "http://store.invalid",
            "spark.hadoop.fs.s3a.secret.key": "made-up",
        }
        with changed_settings(spark, s3_conf):
            deserialized = pickle.loads(
                pickle.dumps(arrow_location(spark, "s3a://bucket") / "a.jpg")
            )
        assert deserialized.s3_options == {
            "endpoint_override": "http://store.invalid",
            "secret_key": "made-up",
        }
        assert repr(deserialized) == "ArrowLocation(url='s3a://bucket/a.jpg')"


class TestFolderTrees:
    def test_listing_includes_hidden_files_empty_files_and_empty_folders(self, listing):
        sizes = {name: len(content) for name, content in FILES.items()} | {
            "a/vacant/": 0
        }
        assert to_row_multiset(
            listing.select("object_name", "size_bytes")
        ) == to_row_multiset(list(sizes.items()))

    def test_inventory_supports_partial_name_prefix(self, spark, tree):
        inventory_df = jobs.file_inventory(
            spark, {}, bucket="raw", prefix="a/b", folder=tree
        )
        assert to_row_multiset(inventory_df.drop("last_modified")) == to_row_multiset(
            [("s3a://raw/a/b/same.png", "same.png", 2.289)]
        )

    def test_missing_folder_returns_empty_listing(self, spark, tree):
        assert objects.list_folder(spark, tree, "media", "nowhere/").isEmpty()

    def test_tasks_fetch_contents_and_digests(self, listing):
        files_df = listing.filter(~F.col("object_name").endswith("/"))
        assert dict(objects.contents(files_df).drop("bucket").collect()) == FILES
        digests = {
            name: hashlib.sha256(content).hexdigest()
            for name, content in FILES.items()
            if content
        }
        assert (
            dict(objects.compute_content_digests(listing).drop("bucket").collect())
            == digests
        )


class TestDownloads:
    class DroppingConnection(io.BytesIO):
        """Stream that raises ConnectionResetError after the first chunk if more data remains."""

        has_delivered = False

        def read(self, size: int) -> bytes:
            chunk = super().read(size)
            if chunk and self.has_delivered:
                raise ConnectionResetError
            self.has_delivered = True
            return chunk

    @pytest.fixture(autouse=True)
    def short_chunks(self, monkeypatch):
        monkeypatch.setattr(objects, "CHUNK_BYTES", 2)
        monkeypatch.setattr(objects, "_PAUSE_SECONDS", 0)

    def download(self, content: bytes) -> bytes:
        return b"".join(
            objects.download(
                SimpleNamespace(open=lambda: self.DroppingConnection(content))
            )
        )

    def test_interrupted_download_resumes_from_last_offset(self):
        assert self.download(bytes(range(20))) == bytes(range(20))

    def test_raises_on_tenth_connection_reset(self):
        with pytest.raises(ConnectionResetError):
            self.download(bytes(range(21)))


class TestArchives:
    @pytest.fixture
    def plan(self, listing):
        files_df = build_file_lookup(
            listing.filter("object_name != 'a/vacant/'"),
            "object_name",
            "size_bytes",
            "last_modified",
        )
        archive_name = F.concat(F.substring_index("object_name", "/", 1), F.lit(".zip"))
        return files_df.withColumns(
            {"archive_name": archive_name, "entry_name": F.col("object_name")}
        )

    def test_files_are_streamed_into_standard_compressed_zip_archives(
        self, spark, listing, plan, output
    ):
        archives_df = write_archives(plan, listing, resolve_location(spark, output))
        extracted = {}
        for path in Path(output).iterdir():
            with zipfile.ZipFile(path) as archive:
                assert {entry.compress_type for entry in archive.infolist()} == {
                    zipfile.ZIP_DEFLATED
                }
                extracted |= {name: archive.read(name) for name in archive.namelist()}
        assert extracted == FILES
        entries_df = read_archives(archives_df, resolve_location(spark, output)).select(
            "entry_name", "content_bytes"
        )
        assert dict(entries_df.collect()) == {
            name: len(content) for name, content in FILES.items()
        }

    def test_only_corrupt_and_stale_archives_are_rewritten(
        self, spark, listing, plan, output
    ):
        folder = Path(output)
        write_archives(
            plan.filter("entry_name != 'a/_hidden'"),
            listing,
            resolve_location(spark, output),
        )
        original_stat = (folder / "ab.zip").stat()
        original_bytes = (folder / "top.jpg.zip").read_bytes()
        (folder / "top.jpg.zip").write_bytes(original_bytes[:-1])

        assert (
            write_archives(plan, listing, resolve_location(spark, output)).count() == 3
        )
        assert sorted(path.name for path in folder.iterdir()) == [
            "a.zip",
            "ab.zip",
            "top.jpg.zip",
        ]
        assert (folder / "ab.zip").stat().st_mtime_ns == original_stat.st_mtime_ns
        assert (folder / "top.jpg.zip").read_bytes() == original_bytes
        with zipfile.ZipFile(folder / "a.zip") as archive:
            assert "a/_hidden" in archive.namelist()


@pytest.mark.parametrize("lines_per_block", [1, 2, 5, 10_000])
def test_label_lines_are_numbered_and_validated(spark, monkeypatch, lines_per_block):
    monkeypatch.setattr(label_files, "LINES_PER_BLOCK", lines_per_block)
    # Synthetic label file with intentionally malformed lines.
    content = b"file,split,label,x,y,width,height\r\n\nb/a.jpg,,caf\xff,1,-2.5,007,4\r\na.jpg,val,car,1,2,3,1e3\na,b"
    files = [
        {"bucket": "inbox", "object_name": name, "content": content}
        for name in ("set/l.csv", "set/l.txt")
    ]
    lines_df = read_label_lines(create_table_df(spark, STORED_OBJECTS, files))
    assert dict(lines_df.select("line_no", "is_well_formed").collect()) == {
        1: False,
        3: True,
        4: False,
        5: False,
    }
    valid_df = lines_df.filter("is_well_formed").select(
        "uri", "split", "label", "x", "y", "width", "height"
    )
    assert to_row_multiset(valid_df) == to_row_multiset(
        [("s3a://inbox/set/b/a.jpg", "", "caf\ufffd", 1.0, -2.5, 7.0, 4.0)]
    )


def test_large_label_file_is_parsed_in_parallel(like_a_cluster):
    content = "".join(f"{i}.jpg,train,car,{i},2,3,4\n" for i in range(400_000)).encode()
    file = {"bucket": "inbox", "object_name": "set/l.csv", "content": content}
    lines_df = read_label_lines(create_table_df(like_a_cluster, STORED_OBJECTS, [file]))
    assert max_task_row_fraction(lines_df.select("line_no")) < 0.25
    assert lines_df.filter("line_no = x + 1").count() == 400_000
