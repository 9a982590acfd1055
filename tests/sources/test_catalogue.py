"""Tests for catalogue table round trips and atomic commits."""

from __future__ import annotations

from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs
from shelfmark.errors import ConcurrentCommit, MissingTable, SchemaMismatch
from shelfmark.plans import get_report_sql
from shelfmark.plans.repairs.lookups import build_delete_change, build_update_change
from shelfmark.sources import locations
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import InputFolder
from shelfmark.sources.namespaces import Namespace
from shelfmark.sources.schemas import (
    ANNOTATIONS,
    ASSETS,
    CATALOGUE_TABLES,
    CATEGORIES,
    LICENSES,
    SENSORS,
    Table,
)
from tests.awkward import DATA_NAMES, write_tables
from tests.support import (
    to_row_multiset,
    diff_tables,
    fail_first_task_attempt,
    explain_plan,
    read_input,
    run_sql,
    create_table_df,
)


@pytest.fixture
def categories(spark):
    """Return a factory that builds a categories DataFrame from (category_id, domain) pairs."""
    return lambda *rows: create_table_df(
        spark, CATEGORIES, [{"category_id": n, "domain": domain} for n, domain in rows]
    )


@pytest.fixture
def catalogue(spark, output, categories) -> Catalogue:
    return Catalogue(spark, output).create(
        {CATEGORIES: categories((1, "air"), (2, "sea"), (3, None))}
    )


def read_category_domains(catalogue: Catalogue) -> dict:
    return dict(catalogue.read(CATEGORIES).select("category_id", "domain").collect())


def test_create_catalogue_round_trips_all_tables_and_is_idempotent(
    spark, awkward, empty, output
):
    jobs.create_catalogue(spark, awkward, output=output)
    jobs.create_catalogue(spark, empty, output=output)
    catalogue = Catalogue(spark, output)
    assert catalogue.version == 1
    for table in CATALOGUE_TABLES:
        assert not diff_tables(
            catalogue.read(table).toArrow(), read_input(awkward, table.name)
        )


def test_schema_mismatch_is_rejected_before_writing(spark, frame, tmp_path, output):
    data_dir = write_tables(tmp_path, {})
    frame("license_id string, name string, url string").write.mode("overwrite").parquet(
        f"{data_dir}/licenses.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="license_id is string, not bigint; licenses.notes is missing",
    ):
        jobs.create_catalogue(spark, data_dir, output=output)
    assert Catalogue(spark, output).tables() == []


def test_schema_allows_widening_but_rejects_narrowing_and_undeclared_fields(frame):
    narrow_ddl = "name string, sensor_id int, type string, intrinsics array<float>, extrinsics array<double>"
    assert SENSORS.conform(frame(narrow_ddl)).schema == SENSORS.schema
    with pytest.raises(SchemaMismatch, match="width is bigint, not int"):
        ASSETS.complete(frame("asset_id bigint, width bigint"))
    with pytest.raises(SchemaMismatch, match="geometry.circle is not declared"):
        ANNOTATIONS.complete(
            frame("annotation_id string, geometry struct<circle: int>")
        )


def test_nested_fields_are_matched_by_name(frame):
    table = Table("shapes", "id bigint, size struct<width: bigint, height: bigint>")
    reordered_df = frame(
        "size struct<height: int, width: int>, id int", ({"height": 1, "width": 2}, 7)
    )
    assert to_row_multiset(table.conform(reordered_df)) == to_row_multiset(
        [(7, (2, 1))]
    )


def test_schema_validation_preserves_nested_column_pruning(spark, sample):
    boxes_df = InputFolder(spark, sample, check_schemas=True)["annotations"].select(
        "geometry.bbox2d.x"
    )
    assert (
        "ReadSchema: struct<geometry:struct<bbox2d:struct<x:double>>>"
        in explain_plan(boxes_df, "formatted")
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, catalogue, categories):
    null_key_df = create_table_df(spark, LICENSES, [{"name": "no id"}])
    with pytest.raises(Exception, match="license_id must not be null"):
        catalogue.commit(
            catalogue.replacing(CATEGORIES, categories((9, "x"))),
            catalogue.appending(LICENSES, null_key_df),
        )
    assert read_category_domains(catalogue.latest()) == {1: "air", 2: "sea", 3: None}
    with pytest.raises(MissingTable):
        catalogue.latest().read(LICENSES)


def test_task_retry_does_not_duplicate_rows(spark, catalogue):
    licenses_df = create_table_df(
        spark, LICENSES, [{"license_id": license_id} for license_id in range(20)]
    ).coalesce(2)
    catalogue.commit(
        catalogue.appending(LICENSES, fail_first_task_attempt(licenses_df))
    )
    assert to_row_multiset(catalogue.read(LICENSES)) == to_row_multiset(licenses_df)


def test_concurrent_commit_is_rejected(catalogue, categories):
    other_writer = catalogue.latest()
    other_writer.commit(other_writer.appending(CATEGORIES, categories((4, "air"))))
    with pytest.raises(ConcurrentCommit):
        catalogue.commit(catalogue.appending(CATEGORIES, categories((5, "air"))))
    assert set(read_category_domains(catalogue.latest())) == {1, 2, 3, 4}


def test_update_rewrites_only_changed_partitions_and_preserves_history(
    spark, frame, output, catalogue
):
    original_folders = set(catalogue.folders(CATEGORIES))
    lookup_df = frame("id bigint, domain string", (1, "land"), (2, "sea"))
    catalogue.commit(
        build_update_change(
            catalogue,
            CATEGORIES,
            lookup_df,
            {"category_id": "id"},
            {"domain": "domain"},
        )
    )
    assert read_category_domains(catalogue) == {1: "land", 2: "sea", 3: None}
    changed_folders = original_folders ^ set(catalogue.folders(CATEGORIES))
    assert sorted(folder.split("/")[1] for folder in changed_folders) == [
        "domain=air",
        "domain=land",
    ]
    assert read_category_domains(Catalogue(spark, output, version=1))[1] == "air"


@pytest.mark.parametrize("encoding", ["UTF-8", "US-ASCII"])
def test_any_partition_value_can_be_dropped_independently(
    spark, monkeypatch, frame, output, categories, encoding
):
    monkeypatch.setattr(locations, "_file_name_encoding", lambda session: encoding)
    catalogue = Catalogue(spark, output).create(
        {CATEGORIES: categories(*enumerate(DATA_NAMES))}
    )
    assert read_category_domains(catalogue) == dict(enumerate(DATA_NAMES))
    assert all(map(str.isascii, catalogue.folders(CATEGORIES))) == (
        encoding == "US-ASCII"
    )
    for to_delete in (DATA_NAMES[::2], DATA_NAMES[1::2]):
        expected = {
            category_id: name
            for category_id, name in read_category_domains(catalogue).items()
            if name is None or name not in to_delete
        }
        catalogue.commit(
            build_delete_change(
                catalogue,
                CATEGORIES,
                frame("domain string", *[(name,) for name in to_delete]),
            )
        )
        assert read_category_domains(catalogue) == expected


def test_partition_column_filter_prunes_partitions(catalogue):
    plan = explain_plan(
        catalogue.read(CATEGORIES).filter(F.col("domain") == "air"), "formatted"
    )
    assert "air" in plan.split("PartitionFilters")[1].splitlines()[0]


def test_long_partition_values_get_distinct_folders_named_by_value_within_length_limit(
    spark, output, categories
):
    within_limit = ["雾" * 26, "雾" * 27, "x" * 248, "/" * 82]
    too_long = ["x" * 249, "x" * 250, "/" * 83]
    catalogue = Catalogue(spark, output).create(
        {CATEGORIES: categories(*enumerate(within_limit + too_long))}
    )
    names = {
        unquote(folder.rpartition("=")[2]) for folder in catalogue.folders(CATEGORIES)
    }
    assert len(names) == 7 and names >= set(within_limit)
    assert read_category_domains(catalogue) == dict(enumerate(within_limit + too_long))


def test_folders_referenced_only_by_older_versions_are_unused(catalogue, categories):
    catalogue.commit(catalogue.appending(CATEGORIES, categories((5, "passing"))))
    catalogue.commit(catalogue.dropping(CATEGORIES, categories((5, "passing"))))
    assert [folder.url.rpartition("/")[2] for folder in catalogue.unused_folders()] == [
        "domain=passing"
    ]
    assert catalogue.unused_folders(retain_last=2) == []


def test_namespace_and_folder_inputs_give_same_job_results(spark, sample):
    inputs = InputFolder(spark, sample)
    namespace = Namespace(spark, "spark_catalog.vision").create(
        {ANNOTATIONS: inputs["annotations"], LICENSES: None}
    )
    namespace.create({ANNOTATIONS: None})
    assert namespace.tables() == ["annotations", "licenses"]
    assert namespace["annotations"].columns == ANNOTATIONS.columns
    assert to_row_multiset(jobs.group_collect(spark, namespace)) == to_row_multiset(
        jobs.group_collect(spark, sample)
    )
    with pytest.raises(MissingTable):
        namespace["assets"]


def test_catalogue_tables_can_be_created_in_namespace(spark, sample):
    report_df = jobs.create_catalogue(spark, sample, namespace="whole")
    assert not diff_tables(
        report_df.toArrow(), run_sql(get_report_sql(jobs.create_catalogue), sample)
    )
    assert [
        column.name
        for column in spark.catalog.listColumns("whole.assets")
        if column.isPartition
    ] == ["data_name"]


def test_in_place_update_fails_without_merge_support(spark, frame):
    namespace = Namespace(spark, "plain").create({LICENSES: None})
    lookup_df = frame("license_id bigint, page string", (1, "moved"))
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        namespace.update_from_lookup(
            "licenses", lookup_df, {"license_id": "license_id"}, {"url": "page"}
        )
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        namespace.update_from_lookup(
            "licenses", lookup_df, {"id": "license_id"}, {"url": "page"}
        )
